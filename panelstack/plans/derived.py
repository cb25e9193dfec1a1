"""Tables derived from the landed inputs in one plan, without writing anything.

Read-only reports use these: the latest raw rows and their staged form are
computed inside the query's own plan, and the whole chain runs as one job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.operators.dedup import keep_last
from panelstack.plans import raw, staging
from panelstack.sources.tables import read_input

DEFAULT_NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def raw_titles(spark: SparkSession, source_dir: str, manga_id: str | None = None) -> DataFrame:
    """Latest occurrence of each title record, or of one: (manga_id, pulled_at, payload, coordinates)."""
    occurrences = raw.title_occurrences(read_input(spark, source_dir, "title_pages"))
    if manga_id is not None:
        # Before the latest row is kept, so that other titles are never shuffled.
        occurrences = occurrences.filter(F.col("manga_id") == F.lit(manga_id))
    return keep_last(occurrences, ["manga_id"], raw.TITLE_ORDER)


def raw_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest pull of each chapter, the four columns unchanged."""
    return raw.latest_chapters(read_input(spark, source_dir, "chapter_pulls"))


def staged_manga(
    spark: SparkSession,
    source_dir: str,
    now: dt.datetime = DEFAULT_NOW,
    source_name: str = staging.DEFAULT_SOURCE,
    cover_base: str = staging.DEFAULT_COVER_BASE,
) -> DataFrame:
    return staging.stage_manga(raw_titles(spark, source_dir), now, source_name, cover_base)


def staged_chapters(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return staging.stage_chapters(raw_chapters(spark, source_dir), now)


def title_fields(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    """``manga_id`` and some other columns of the staged titles.

    Every landed copy is parsed before the latest is kept, so only these
    columns are shuffled, never whole payloads.
    """
    occurrences = raw.title_occurrences(read_input(spark, source_dir, "title_pages"))
    staged = staging.stage_manga(occurrences, DEFAULT_NOW, carry=raw.TITLE_ORDER)
    latest = keep_last(staged.select("manga_id", *columns, *raw.TITLE_ORDER), ["manga_id"], raw.TITLE_ORDER)
    return latest.select("manga_id", *columns)


def chapter_fields(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    """``chapter_id`` and some other columns of the staged chapters, parsed before the latest pull is kept."""
    pulls = read_input(spark, source_dir, "chapter_pulls")
    staged = staging.stage_chapters(pulls, DEFAULT_NOW, carry=["pulled_at"])
    latest = keep_last(staged.select("chapter_id", *columns, "pulled_at"), ["chapter_id"], ["pulled_at"])
    return latest.select("chapter_id", *columns)


def staged_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_statistics(raw.latest_statistics(read_input(spark, source_dir, "stat_responses")))
