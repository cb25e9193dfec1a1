"""The reporting table: every staged title with its statistics and the reader's follow.

Two left joins on ``manga_id``. The statistics table has one row per title
and the follows table one row per followed title, so neither join multiplies
rows. Spark broadcasts the follows side while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.plans import derived
from panelstack.plans.follows import follows_from
from panelstack.session import run_folder
from panelstack.warehouse import Warehouse

CORE_COLUMNS = [
    "manga_id", "source", "title", "title_japanese", "description", "original_language",
    "status", "year", "content_rating", "tags", "authors", "artists", "cover_url",
    "created_at_source", "updated_at_source", "ingested_at",
    "rating_average", "rating_bayesian", "rating_distribution", "follows", "comments_count",
    "statistics_pulled_at", "user_rating", "user_rated_at", "user_followed_at", "is_followed",
]


def build_core_manga(staged: DataFrame, statistics: DataFrame, follows: DataFrame) -> DataFrame:
    """One row per staged title; statistics and follows without a staged title are dropped."""
    stats = statistics.select(
        "manga_id", "rating_average", "rating_bayesian", "rating_distribution", "follows",
        "comments_count", F.col("pulled_at").alias("statistics_pulled_at"),
    )
    mine = follows.select(
        "manga_id",
        F.col("rating").alias("user_rating"),
        F.col("rated_at").alias("user_rated_at"),
        F.col("followed_at").alias("user_followed_at"),
        F.lit(True).alias("_followed"),
    )
    joined = (
        staged.drop("alt_titles")
        .join(stats, "manga_id", "left")
        .join(mine, "manga_id", "left")
    )
    return joined.withColumn("is_followed", F.coalesce("_followed", F.lit(False))).select(*CORE_COLUMNS)


def run_build_core_manga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the reporting table from the landed inputs and replace it in full."""
    core = build_core_manga(
        derived.staged_manga(spark, source_dir),
        derived.staged_statistics(spark, source_dir),
        follows_from(spark, source_dir),
    )
    warehouse = Warehouse(spark, run_folder(spark, "core_manga"))
    return warehouse.replace("core_manga", core)
