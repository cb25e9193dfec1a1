"""Catalogue reports beyond the service's own pages.

``tag_counts`` shows which tags dominate the catalogue, ``group_activity``
which scanlation groups published lately, and ``reading_list`` where the
reader stands on every followed title. All are grouped aggregations with
map-side partial aggregation; the follows side of the reading list is
broadcast only when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.operators.paging import available
from panelstack.plans import derived
from panelstack.plans.follows import follows_from


def tag_counts(staged_titles: DataFrame) -> DataFrame:
    """Titles per tag, most used first."""
    tags = staged_titles.select("manga_id", F.explode("tags").alias("tag"))
    counted = tags.groupBy("tag").agg(F.count(F.lit(1)).cast("bigint").alias("titles"))
    return counted.orderBy(F.col("titles").desc(), F.col("tag").asc_nulls_first())


def group_activity(staged_chapters: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Chapters and distinct titles per scanlation group published in ``(now - days, now]``.

    Chapters without a group form one group (NULL).
    """
    ts = F.col("published_at")
    end = F.lit(now).cast("timestamp")
    recent = staged_chapters.filter((ts > end - F.expr(f"INTERVAL {int(days)} DAYS")) & (ts <= end))
    grouped = recent.groupBy("scanlation_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("chapters"),
        F.count_distinct("manga_id").cast("bigint").alias("titles"),
    )
    return grouped.orderBy(F.col("chapters").desc(), F.col("scanlation_group").asc_nulls_first())


def reading_list(follows: DataFrame, staged_chapters: DataFrame, staged_titles: DataFrame) -> DataFrame:
    """Per followed title: its status, available chapters and the latest available one.

    The latest chapter is the one published last (ties: the greatest id);
    chapters without a publication time count as available but not as latest.
    """
    mine = follows.select("manga_id", "title")
    chapters = staged_chapters.filter(available()).select("manga_id", "chapter_id", "chapter_number", "published_at")
    per_title = chapters.groupBy("manga_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("available_chapters"),
        F.max("published_at").alias("latest_published_at"),
        F.max_by(
            F.when(F.col("published_at").isNotNull(), F.col("chapter_number")),
            F.when(F.col("published_at").isNotNull(), F.struct(F.col("published_at"), F.col("chapter_id"))),
        ).alias("latest_chapter"),
    )
    statuses = staged_titles.select("manga_id", "status")
    out = mine.join(per_title, "manga_id", "left").join(statuses, "manga_id", "left")
    return out.select(
        "manga_id", "title", "status",
        F.coalesce("available_chapters", F.lit(0)).cast("bigint").alias("available_chapters"),
        "latest_chapter", "latest_published_at",
    )


# -- runs over a folder of landed inputs -------------------------------------------
def run_tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_counts(derived.title_fields(spark, source_dir, ["tags"]))


def run_group_activity(spark: SparkSession, source_dir: str, now: dt.datetime = derived.DEFAULT_NOW,
                       days: int = 30) -> DataFrame:
    chapters = derived.chapter_fields(spark, source_dir, ["manga_id", "published_at", "scanlation_group"])
    return group_activity(chapters, now, days)


def run_reading_list(spark: SparkSession, source_dir: str) -> DataFrame:
    chapters = derived.chapter_fields(spark, source_dir, ["manga_id", "chapter_number", "published_at", "is_unavailable"])
    titles = derived.title_fields(spark, source_dir, ["status"])
    return reading_list(follows_from(spark, source_dir), chapters, titles)
