"""Raw loads: landed responses into keyed raw tables.

A load unpacks its input, keeps the latest copy of each key, upserts it into
the raw table (written as a new version), records a load report and only then
moves its cursor. Loading the same input again, or the same input split into
batches applied in pull order, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.dedup import keep_last
from panelstack.operators.merge import upsert, upsert_newest
from panelstack.plans.cursors import CursorStore
from panelstack.sources.pages import (
    failed_statistics,
    rejected_pages,
    statistics_entries,
    unpack_pages,
)
from panelstack.warehouse import Warehouse

log = logging.getLogger(__name__)

TITLE_ORDER = ["pulled_at", "window_start", "page_offset", "position"]
RAW_TITLE_COLUMNS = ["manga_id", "pulled_at", "payload"]
EXECUTION_TYPES = ("incremental", "manual_run", "backfill")

REPORTS = "load_reports"
REPORT_SCHEMA = "job string, run_at timestamp, metric string, value bigint"


class LoadRejected(RuntimeError):
    """A load refused before writing anything (empty backfill, unknown mode, bad input)."""


def record_report(warehouse: Warehouse, job: str, run_at: dt.datetime, metrics: dict[str, int]) -> None:
    """Append a load's figures (rows received, rows written, ...) to the report table."""
    rows = [(job, run_at, k, int(v) if v is not None else None) for k, v in metrics.items()]
    log.info("%s at %s: %s", job, run_at, metrics)
    warehouse.append(REPORTS, warehouse.spark.createDataFrame(rows, REPORT_SCHEMA))


PAGE_KEYS = ["pulled_at", "window_start", "page_offset"]
BATCH_KEYS = ["pulled_at", "batch_no"]


def quarantine(warehouse: Warehouse, name: str, rejected: DataFrame, keys: list[str]) -> None:
    """Keep rejected responses, keyed by their coordinates, so a replayed load adds none twice."""
    unique = keep_last(rejected, keys, ["body"])
    warehouse.merge_keyed(name, unique, keys, lambda current, batch: upsert(current, batch, keys), unique.schema)


# -- titles ---------------------------------------------------------------------
def title_occurrences(pages: DataFrame) -> DataFrame:
    """Every record occurrence with an id, with the coordinates that order them."""
    recs = unpack_pages(pages).filter(F.col("record_id").isNotNull())
    return recs.select(
        F.col("record_id").alias("manga_id"), "pulled_at", F.col("record").alias("payload"),
        "window_start", "page_offset", "position",
    )


def latest_titles(pages: DataFrame) -> DataFrame:
    """One row per record id: the occurrence with the greatest (pulled_at, window_start, page_offset, position)."""
    return keep_last(title_occurrences(pages), ["manga_id"], TITLE_ORDER)


def check_execution_type(execution_type: str, batch: DataFrame) -> None:
    """Refuse unknown execution types, and a backfill that would empty its table."""
    if execution_type not in EXECUTION_TYPES:
        raise LoadRejected(f"unknown execution type {execution_type!r}")
    if execution_type == "backfill" and batch.isEmpty():
        raise LoadRejected("the backfill batch is empty; the raw table is left as it was")


def load_titles(
    warehouse: Warehouse,
    pages: DataFrame,
    cursors: CursorStore,
    run_at: dt.datetime,
    execution_type: str = "incremental",
) -> DataFrame:
    """Quarantine bad pages, write the raw title table, report, then move ``load_manga``.

    Execution types are those of ``load_chapters``.
    """
    check_execution_type(execution_type, title_occurrences(pages))
    quarantine(warehouse, "quarantine_title_pages", rejected_pages(pages), PAGE_KEYS)
    obs = Observation("title_load")
    occurrences = title_occurrences(pages).observe(
        obs, F.count(F.lit(1)).alias("received"), F.max("pulled_at").alias("high_water")
    )
    batch = keep_last(occurrences, ["manga_id"], TITLE_ORDER)
    if execution_type == "backfill":
        written = warehouse.replace_keyed("raw_titles", batch, ["manga_id"], schemas.RAW_TITLES)
    else:
        written = merge_titles(warehouse, batch)
    metrics = obs.get
    record_report(warehouse, "load_manga", run_at, {"received": metrics.get("received", 0)})
    if metrics.get("high_water") is not None:
        cursors.save("load_manga", metrics["high_water"], run_at)
    return written


def merge_titles(warehouse: Warehouse, latest: DataFrame) -> DataFrame:
    """Upsert the latest title occurrences into the raw title table; the newest occurrence wins."""
    return warehouse.merge_keyed(
        "raw_titles", latest, ["manga_id"],
        lambda current, batch: upsert_newest(current, batch, ["manga_id"], TITLE_ORDER),
        schemas.RAW_TITLES,
    )


def merge_chapters(warehouse: Warehouse, latest: DataFrame) -> DataFrame:
    """Upsert the latest chapter pulls into the raw chapter table; an older pull never wins."""
    return warehouse.merge_keyed(
        "raw_chapters", latest, ["chapter_id"],
        lambda current, batch: upsert_newest(current, batch, ["chapter_id"], ["pulled_at"]),
        schemas.RAW_CHAPTERS,
    )


# -- chapters -------------------------------------------------------------------
def latest_chapters(pulls: DataFrame) -> DataFrame:
    """One row per chapter_id: the pull with the greatest pulled_at, columns unchanged."""
    return keep_last(pulls.select(*schemas.RAW_CHAPTERS.fieldNames()), ["chapter_id"], ["pulled_at"])


def load_chapters(
    warehouse: Warehouse,
    pulls: DataFrame,
    cursors: CursorStore,
    run_at: dt.datetime,
    execution_type: str = "incremental",
) -> DataFrame:
    """Write chapter responses into the raw chapter table, report, then move ``load_chapters``.

    ``incremental`` and ``manual_run`` upsert (an older pull never replaces a
    newer one); ``backfill`` replaces the whole table with the batch and
    refuses an empty batch, leaving the table untouched.
    """
    check_execution_type(execution_type, pulls)
    obs = Observation("chapter_load")
    observed = pulls.observe(
        obs,
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("manga_id").isNull()).alias("without_manga_id"),
        F.max("pulled_at").alias("high_water"),
    )
    batch = latest_chapters(observed)
    if execution_type == "backfill":
        written = warehouse.replace_keyed("raw_chapters", batch, ["chapter_id"], schemas.RAW_CHAPTERS)
    else:
        written = merge_chapters(warehouse, batch)
    metrics = obs.get
    if metrics.get("without_manga_id"):
        log.warning("%d chapter rows have no manga_id; kept", metrics["without_manga_id"])
    record_report(
        warehouse, "load_chapters", run_at,
        {"received": metrics.get("received", 0), "without_manga_id": metrics.get("without_manga_id", 0)},
    )
    if metrics.get("high_water") is not None:
        cursors.save("load_chapters", metrics["high_water"], run_at)
    return written


# -- statistics -------------------------------------------------------------------
def latest_statistics(responses: DataFrame) -> DataFrame:
    """One raw statistics row per title id: the entry with the greatest pulled_at."""
    return keep_last(statistics_entries(responses), ["manga_id"], ["pulled_at"])


def load_statistics(warehouse: Warehouse, responses: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Quarantine failed batches and upsert the raw statistics table."""
    quarantine(warehouse, "quarantine_statistics", failed_statistics(responses), BATCH_KEYS)
    obs = Observation("statistics_load")
    entries = statistics_entries(responses).observe(obs, F.count(F.lit(1)).alias("received"))
    batch = keep_last(entries, ["manga_id"], ["pulled_at"])
    written = warehouse.merge_keyed(
        "raw_statistics", batch, ["manga_id"],
        lambda current, new: upsert_newest(current, new, ["manga_id"], ["pulled_at"]),
        schemas.RAW_STATISTICS,
    )
    record_report(warehouse, "load_statistics", run_at, {"received": obs.get.get("received", 0)})
    return written


def open_run(spark: SparkSession, source_dir: str, root: str) -> tuple[Warehouse, CursorStore]:
    """A warehouse at ``root`` whose cursor table starts from the landed cursors."""
    from panelstack.sources.tables import read_input

    warehouse = Warehouse(spark, root)
    return warehouse, CursorStore(warehouse, read_input(spark, source_dir, "cursors"))


def run_unpack_pages(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One row per record of every landed listing page; rejected pages go to quarantine."""
    from panelstack.session import run_folder
    from panelstack.sources.tables import read_input

    pages = read_input(spark, source_dir, "title_pages")
    warehouse = Warehouse(spark, root or run_folder(spark, "unpack_pages"))
    quarantine(warehouse, "quarantine_title_pages", rejected_pages(pages), PAGE_KEYS)
    return unpack_pages(pages)
