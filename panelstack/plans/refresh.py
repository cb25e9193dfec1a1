"""Scheduled jobs: raw loads, staging merges, statistics refresh and the end-to-end runs.

Each job writes its tables as new versions in a warehouse folder, then moves
its cursors. A failed step raises before any later cursor is written, so the
next run repeats the work; every write is keyed and idempotent.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.plans import raw, staging
from panelstack.operators.merge import assert_same_schema, upsert
from panelstack.plans.cursors import CursorStore, PendingCursors
from panelstack.plans.derived import DEFAULT_NOW
from panelstack.session import run_folder
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

DEFAULT_CUT = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def _open(spark: SparkSession, source_dir: str, label: str, root: str | None) -> tuple[Warehouse, CursorStore]:
    return raw.open_run(spark, source_dir, root or run_folder(spark, label))


# -- staging merges ------------------------------------------------------------------
def merge_into_staged(warehouse: Warehouse, name: str, target: DataFrame | None, fresh: DataFrame,
                      keys: list[str], schema) -> DataFrame:
    """Merge freshly staged rows by key, replacing whole rows; refuse a changed schema.

    Only the key buckets holding fresh rows are rewritten.
    """
    if target is not None:
        # The schema in the stored files, not the one they were just read with.
        assert_same_schema(warehouse.read(name).schema, fresh.schema)
    return warehouse.merge_keyed(name, fresh, keys, lambda current, batch: upsert(current, batch, keys), schema)


def stage_titles_incremental(warehouse: Warehouse, raw_titles: DataFrame, now: dt.datetime,
                             source_name: str = staging.DEFAULT_SOURCE,
                             cover_base: str = staging.DEFAULT_COVER_BASE) -> DataFrame:
    """Merge raw titles pulled after the staged high-water mark into the staged title table."""
    target = warehouse.read("stg_manga", schemas.STAGED_MANGA)
    mark = None if target is None else staging.high_water(target, "ingested_at")
    fresh = staging.stage_manga(staging.delta(raw_titles, mark), now, source_name, cover_base)
    return merge_into_staged(warehouse, "stg_manga", target, fresh, ["source", "manga_id"], schemas.STAGED_MANGA)


def stage_chapters_incremental(warehouse: Warehouse, raw_chapters: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge raw chapters pulled after the staged high-water mark into the staged chapter table."""
    target = warehouse.read("stg_chapters", schemas.STAGED_CHAPTERS)
    mark = None if target is None else staging.high_water(target, "ingested_at")
    obs = Observation("staged_chapters")
    fresh = staging.stage_chapters(staging.delta(raw_chapters, mark), now).observe(
        obs, F.count_if(F.col("manga_id").isNull()).alias("without_manga_id")
    )
    written = merge_into_staged(warehouse, "stg_chapters", target, fresh, ["chapter_id"], schemas.STAGED_CHAPTERS)
    orphans = obs.get.get("without_manga_id") or 0
    if orphans:
        raw.log.warning("%d newly staged chapters have no manga_id; kept", orphans)
    return written


def stage_statistics_incremental(warehouse: Warehouse, raw_statistics: DataFrame,
                                 exported: Observation | None = None) -> DataFrame:
    """Merge newer raw statistics into the typed table; ``exported`` observes the number of merged ``rows``."""
    target = warehouse.read("stg_manga_statistics", schemas.STAGED_STATISTICS)
    mark = None if target is None else staging.high_water(target, "pulled_at")
    fresh = staging.stage_statistics(staging.delta(raw_statistics, mark))
    if exported is not None:
        fresh = fresh.observe(exported, F.count(F.lit(1)).alias("rows"))
    return merge_into_staged(warehouse, "stg_manga_statistics", target, fresh, ["manga_id"],
                             schemas.STAGED_STATISTICS)


def run_stage_manga(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                    source_name: str = staging.DEFAULT_SOURCE, cover_base: str = staging.DEFAULT_COVER_BASE,
                    root: str | None = None) -> DataFrame:
    """Stage the latest title records and merge them into the staged title table."""
    warehouse = Warehouse(spark, root or run_folder(spark, "stage_manga"))
    latest = raw.latest_titles(read_input(spark, source_dir, "title_pages"))
    return stage_titles_incremental(warehouse, latest, now, source_name, cover_base)


def run_stage_chapters(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                       root: str | None = None) -> DataFrame:
    """Stage the latest chapter pulls and merge them into the staged chapter table."""
    warehouse = Warehouse(spark, root or run_folder(spark, "stage_chapters"))
    latest = raw.latest_chapters(read_input(spark, source_dir, "chapter_pulls"))
    return stage_chapters_incremental(warehouse, latest, now)


# -- raw loads ---------------------------------------------------------------------------
def guard_input(spark: SparkSession, source_dir: str, name: str) -> None:
    """Stop a load before any write when its landed input lacks required columns or rows."""
    from panelstack.plans.quality import guard, require_columns
    from panelstack.sources.tables import read_input_raw

    guard(require_columns({name: read_input_raw(spark, source_dir, name)}))


def run_ingest_title_pages(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                           root: str | None = None) -> DataFrame:
    guard_input(spark, source_dir, "title_pages")
    warehouse, cursors = _open(spark, source_dir, "ingest_titles", root)
    written = raw.load_titles(warehouse, read_input(spark, source_dir, "title_pages"), cursors, now)
    return written.select(*raw.RAW_TITLE_COLUMNS)


def run_ingest_chapter_pulls(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                             root: str | None = None) -> DataFrame:
    guard_input(spark, source_dir, "chapter_pulls")
    warehouse, cursors = _open(spark, source_dir, "ingest_chapters", root)
    return raw.load_chapters(warehouse, read_input(spark, source_dir, "chapter_pulls"), cursors, now)


def run_backfill_replace(spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_CUT,
                         execution_type: str = "backfill", now: dt.datetime = DEFAULT_NOW,
                         root: str | None = None) -> DataFrame:
    """Load every pull, then re-load the pulls up to ``cut`` with ``execution_type``."""
    guard_input(spark, source_dir, "chapter_pulls")
    warehouse, cursors = _open(spark, source_dir, "backfill", root)
    pulls = read_input(spark, source_dir, "chapter_pulls")
    raw.load_chapters(warehouse, pulls, cursors, now)
    batch = pulls.filter(F.col("pulled_at") <= F.lit(cut).cast("timestamp"))
    return raw.load_chapters(warehouse, batch, cursors, now, execution_type=execution_type)


def backfill_titles(warehouse: Warehouse, cursors: CursorStore, pages: DataFrame, now: dt.datetime,
                    execution_type: str = "backfill") -> DataFrame:
    """Replace the raw title table with these pages' records and rebuild the staged titles from it.

    Other execution types upsert instead. The cursor moves last.
    """
    pending = PendingCursors(cursors)
    written = raw.load_titles(warehouse, pages, pending, now, execution_type)
    if execution_type == "backfill":
        staged = warehouse.replace_keyed("stg_manga", staging.stage_manga(written, now), ["source", "manga_id"],
                                         schemas.STAGED_MANGA)
    else:
        staged = stage_titles_incremental(warehouse, written, now)
    pending.commit()
    return staged


def run_backfill_titles(spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_CUT,
                        execution_type: str = "backfill", now: dt.datetime = DEFAULT_NOW,
                        root: str | None = None) -> DataFrame:
    """Load every listing page, then backfill from the pages fetched up to ``cut``."""
    guard_input(spark, source_dir, "title_pages")
    warehouse, cursors = _open(spark, source_dir, "backfill_titles", root)
    pages = read_input(spark, source_dir, "title_pages")
    raw.load_titles(warehouse, pages, cursors, now)
    batch = pages.filter(F.col("pulled_at") <= F.lit(cut).cast("timestamp"))
    return backfill_titles(warehouse, cursors, batch, now, execution_type)


def run_unpack_statistics(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                          root: str | None = None) -> DataFrame:
    warehouse = Warehouse(spark, root or run_folder(spark, "unpack_statistics"))
    return raw.load_statistics(warehouse, read_input(spark, source_dir, "stat_responses"), now)


def plan_statistics_requests(warehouse: Warehouse, known_titles: DataFrame, size: int = 100) -> DataFrame:
    """The request batches of the next statistics read: every known id, sorted, in batches of ``size``."""
    from panelstack.plans.windows import key_batches

    return warehouse.replace("statistics_requests", key_batches(known_titles, size))


def refresh_statistics(warehouse: Warehouse, responses: DataFrame, run_at: dt.datetime,
                       known_titles: DataFrame | None = None) -> DataFrame:
    """Upsert raw statistics, merge the typed statistics table, report rows and run time.

    With ``known_titles`` (rows with ``manga_id``), the request batches for
    the next read are planned as well.
    """
    started = time.monotonic()
    if known_titles is not None:
        plan_statistics_requests(warehouse, known_titles)
    written_raw = raw.load_statistics(warehouse, responses, run_at)
    exported = Observation("exported_statistics")
    typed = stage_statistics_incremental(warehouse, written_raw, exported)
    raw.record_report(
        warehouse, "refresh_statistics", run_at,
        {"rows_exported": exported.get.get("rows", 0), "run_ms": int((time.monotonic() - started) * 1000)},
    )
    return typed


def run_refresh_statistics(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                           root: str | None = None) -> DataFrame:
    warehouse = Warehouse(spark, root or run_folder(spark, "refresh_statistics"))
    known = raw.latest_titles(read_input(spark, source_dir, "title_pages"))
    return refresh_statistics(warehouse, read_input(spark, source_dir, "stat_responses"), now, known)


def statistics_run_summary(responses: DataFrame) -> DataFrame:
    """Per statistics run: batches, failed batches and title entries received."""
    stats = F.from_json("body", schemas.STATISTICS_BODY)["statistics"]
    return responses.groupBy("pulled_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.count_if(stats.isNull()).cast("bigint").alias("failed_batches"),
        F.coalesce(F.sum(F.size(F.coalesce(stats, F.create_map()))), F.lit(0)).cast("bigint").alias("ids"),
    )


def run_statistics_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics_run_summary(read_input(spark, source_dir, "stat_responses"))


# -- incremental checks ---------------------------------------------------------------------
def run_delta_rows(spark: SparkSession, source_dir: str, mark: dt.datetime | None = DEFAULT_CUT) -> DataFrame:
    """Latest raw chapter rows pulled strictly after ``mark`` (all of them when it is None)."""
    return staging.delta(raw.latest_chapters(read_input(spark, source_dir, "chapter_pulls")), mark)


def run_incremental_stage_chapters(spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_CUT,
                                   now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Stage the pulls up to ``cut`` in full, then merge the rest incrementally."""
    guard_input(spark, source_dir, "chapter_pulls")
    warehouse, cursors = _open(spark, source_dir, "incremental_chapters", root)
    pulls = read_input(spark, source_dir, "chapter_pulls")
    first = raw.load_chapters(warehouse, pulls.filter(F.col("pulled_at") <= F.lit(cut).cast("timestamp")),
                              cursors, cut)
    stage_chapters_incremental(warehouse, first, cut)
    second = raw.load_chapters(warehouse, pulls, cursors, now)
    return stage_chapters_incremental(warehouse, second, now)


def high_water_marks(raw_titles: DataFrame, pulls: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest pull time held in each raw table (NULL when none qualifies)."""
    titles = raw_titles.agg(F.max("pulled_at").alias("high_water")).select(F.lit("titles").alias("table_name"), "high_water")
    chapters = pulls.agg(F.max("pulled_at").alias("high_water")).select(F.lit("chapters").alias("table_name"), "high_water")
    stats = F.from_json("body", schemas.STATISTICS_BODY)["statistics"]
    statistics = (
        responses.filter(F.size(F.coalesce(stats, F.create_map())) > 0)
        .agg(F.max("pulled_at").alias("high_water"))
        .select(F.lit("statistics").alias("table_name"), "high_water")
    )
    return titles.unionByName(chapters).unionByName(statistics)


def run_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    return high_water_marks(
        raw.title_occurrences(read_input(spark, source_dir, "title_pages")),
        read_input(spark, source_dir, "chapter_pulls"),
        read_input(spark, source_dir, "stat_responses"),
    )


# -- end-to-end runs -------------------------------------------------------------------------
def refresh_chapters(warehouse: Warehouse, cursors: CursorStore, pulls: DataFrame, follows: DataFrame,
                     staged_titles: DataFrame | None, now: dt.datetime, **digest_args) -> DataFrame:
    """Land chapter pulls, merge them into staged chapters, then write chapter digests.

    The staged chapters of this run carry ``ingested_at = now``; the digest
    step announces those newer than its cursor. All cursors move at the end,
    after the outbox is written.
    """
    from panelstack.plans.digests import publish_chapter_digests

    pending = PendingCursors(cursors)
    written_raw = raw.load_chapters(warehouse, pulls, pending, now)
    staged = stage_chapters_incremental(warehouse, written_raw, now)
    publish_chapter_digests(warehouse, pending, staged, follows, staged_titles, now, **digest_args)
    pending.commit()
    return staged


def run_refresh_chapters(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                         root: str | None = None) -> DataFrame:
    from panelstack.plans.derived import staged_manga
    from panelstack.plans.follows import follows_from

    guard_input(spark, source_dir, "chapter_pulls")
    warehouse, cursors = _open(spark, source_dir, "refresh_chapters", root)
    return refresh_chapters(
        warehouse, cursors, read_input(spark, source_dir, "chapter_pulls"),
        follows_from(spark, source_dir), staged_manga(spark, source_dir, now), now,
    )


def refresh_manga(warehouse: Warehouse, cursors: CursorStore, pages: DataFrame, now: dt.datetime,
                  **alert_args) -> DataFrame:
    """Land listing pages, merge them into staged titles, then write title alerts."""
    from panelstack.plans.digests import publish_manga_alerts

    pending = PendingCursors(cursors)
    written_raw = raw.load_titles(warehouse, pages, pending, now)
    staged = stage_titles_incremental(warehouse, written_raw, now)
    publish_manga_alerts(warehouse, pending, staged, now, **alert_args)
    pending.commit()
    return staged


def run_refresh_manga(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW,
                      root: str | None = None) -> DataFrame:
    guard_input(spark, source_dir, "title_pages")
    warehouse, cursors = _open(spark, source_dir, "refresh_manga", root)
    return refresh_manga(warehouse, cursors, read_input(spark, source_dir, "title_pages"), now)

