"""Chapters beyond their own table: missing numbers, followers around a release, and chapters stored by an older release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.paging import not_known_unavailable
from panelstack.plans import derived
from panelstack.plans.history import statistics_trends
from panelstack.session import run_folder
from panelstack.sources.tables import read_input, read_input_raw
from panelstack.warehouse import Warehouse

DEFAULT_LANGUAGE = "en"


def missing_chapters(chapters: DataFrame, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Every unbroken run of whole chapter numbers that a title lacks below its greatest one.

    Only available chapters in ``language`` count, and only numbers of plain
    digits: 12.5 stands for neither 12 nor 13.
    """
    number = F.when(F.col("chapter_number").rlike(r"^[0-9]{1,9}\z"), F.col("chapter_number")).cast("bigint")
    held = chapters.filter((F.col("language") == language) & not_known_unavailable() & F.col("manga_id").isNotNull())
    held = held.select("manga_id", number.alias("n")).filter("n IS NOT NULL").distinct()
    last = F.lag("n", 1, 0).over(Window.partitionBy("manga_id").orderBy("n"))
    runs = held.withColumn("last", last).filter(F.col("n") > F.col("last") + 1)
    return runs.select("manga_id", (F.col("last") + 1).alias("first_missing"), (F.col("n") - 1).alias("last_missing"))


def release_followers(chapters: DataFrame, trends: DataFrame) -> DataFrame:
    """Per published chapter the followers its title had last before the release, and first after it.

    A title's entries, one per statistics run, go to its chapters as one sorted
    array. So no chapter is paired with every entry, and a title with very many
    chapters may be spread over many tasks.
    """
    entries = trends.filter("follows IS NOT NULL").groupBy("manga_id").agg(
        F.array_sort(F.collect_list(F.struct("pulled_at", "follows"))).alias("entries")
    )
    published = chapters.filter("manga_id IS NOT NULL AND published_at IS NOT NULL").select("chapter_id", "manga_id", "published_at")
    earlier = F.filter("entries", lambda e: e["pulled_at"] <= F.col("published_at"))
    later = F.filter("entries", lambda e: e["pulled_at"] > F.col("published_at"))
    return published.join(entries, "manga_id", "left").select(
        "chapter_id", "manga_id", "published_at",
        F.try_element_at(earlier, F.lit(-1))["follows"].alias("follows_before"),
        F.try_element_at(later, F.lit(1))["follows"].alias("follows_after"),
    ).withColumn("follows_change", F.col("follows_after").cast("bigint") - F.col("follows_before"))


def plain_number(value: Column) -> Column:
    """A double as text with the fewest digits that give it back, never with an exponent; NULL unless finite."""
    text = value.cast("string")
    decimals = F.regexp_extract(text, r"\.([0-9]+?)0*(?:E|$)", 1)
    whole = F.regexp_extract(text, r"^-?([0-9]+)\.", 1)
    power = F.coalesce(F.nullif(F.regexp_extract(text, r"E(-?[0-9]+)$", 1), F.lit("")).cast("int"), F.lit(0))
    digits = F.concat(whole, F.regexp_replace(decimals, "^0$", ""))
    # Where the point goes in the row of digits, which gets zeros on either side as needed.
    point = F.length(whole) + power
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits)
    before = F.greatest(point, F.lit(1))
    padded = F.rpad(padded, F.greatest(F.length(padded), before), "0")
    after = F.substring(padded, before + 1, F.length(padded))
    number = F.concat(F.substring(padded, F.lit(1), before), F.when(after != "", F.concat(F.lit("."), after)).otherwise(""))
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return F.when(finite, F.concat(F.when(value < 0, "-").otherwise(""), number))


def upgrade_stored(stored: DataFrame) -> DataFrame:
    """Chapters in the columns of an older release, in today's columns. A page number that doesn't fit is an error."""
    changed = {
        "chapter_number": plain_number(F.col("chapter_number")),
        "title": F.nullif("title", F.lit("")), "external_url": F.nullif("external_url", F.lit("")),
        "created_at_source": F.lit(None), "updated_at_source": F.lit(None),
    }
    return stored.select(*[
        changed.get(field.name, F.col(field.name)).cast(field.dataType).alias(field.name) for field in schemas.STAGED_CHAPTERS.fields
    ])


def upgrade_chapters(warehouse: Warehouse, stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Replace the staged chapter table with the stored chapters, upgraded, and today's, which win.

    The stored table isn't touched, and a failed run leaves the staged one as it was.
    """
    kept = upgrade_stored(stored).join(staged.select("chapter_id"), "chapter_id", "left_anti")
    return warehouse.replace_keyed("stg_chapters", kept.unionByName(staged), ["chapter_id"], schemas.STAGED_CHAPTERS)


# -- runs over a folder of landed inputs -------------------------------------------
def run_missing_chapters(spark: SparkSession, source_dir: str, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    columns = ["manga_id", "chapter_number", "language", "is_unavailable"]
    return missing_chapters(derived.chapter_fields(spark, source_dir, columns), language)


def run_release_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    chapters = derived.chapter_fields(spark, source_dir, ["manga_id", "published_at"])
    return release_followers(chapters, statistics_trends(read_input(spark, source_dir, "stat_responses")))


def run_upgrade_chapters(spark: SparkSession, source_dir: str, now: dt.datetime = derived.DEFAULT_NOW,
                         root: str | None = None) -> DataFrame:
    warehouse = Warehouse(spark, root or run_folder(spark, "upgrade_chapters"))
    return upgrade_chapters(warehouse, read_input_raw(spark, source_dir, "stored_chapters"), derived.staged_chapters(spark, source_dir, now))
