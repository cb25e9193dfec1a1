"""What repeated fetches tell beyond the latest copy: complete fetches, trends, versions and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.operators.dedup import keep_last
from panelstack.plans import derived, raw, staging
from panelstack.plans.follows import follows_from
from panelstack.session import cut_lineage
from panelstack.sources.pages import statistics_entries
from panelstack.sources.tables import read_input

PAGE_SIZE = 100
LISTING_BODY = "struct<data: array<string>, total: string>"
#: A change in one of these begins a new version of a title.
VERSIONED = ["title", "status", "year", "content_rating", "tags", "cover_url"]


def fetch_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per fetch of a listing window: records stated and landed, and the offsets to fetch again.

    A page counts if its body has a ``data`` array. Copies of a page count once,
    with the longest array. A fetch that states no total is never complete.
    """
    fetch = ["window_start", "window_end", "pulled_at"]
    body = F.from_json("body", LISTING_BODY)
    sized = pages.select(*fetch, "page_offset", body["data"].isNotNull().alias("good"), F.size(body["data"]).alias("n"),
                         body["total"].cast("bigint").alias("total"))
    offsets = sized.groupBy(*fetch, "page_offset").agg(
        F.max(F.when(F.col("good"), F.col("n"))).alias("n"), F.max(F.when(F.col("good"), F.col("total"))).alias("total")
    )
    # One fetch has few offsets: the source refuses high ones.
    found = offsets.groupBy(*fetch).agg(
        F.max("total").alias("expected"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("landed"),
        F.collect_list("page_offset").alias("asked"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.col("page_offset"))).alias("good"),
    )
    needed = F.when(
        F.col("expected") > 0, F.sequence(F.lit(0), (F.col("expected") - 1).cast("int"), F.lit(page_size))
    ).otherwise(F.array().cast("array<int>"))
    missing = F.array_sort(F.array_except(F.concat("asked", needed), "good"))
    complete = F.coalesce((F.size("missing_offsets") == 0) & (F.col("landed") >= F.col("expected")), F.lit(False))
    return found.withColumn("missing_offsets", missing).select(
        *fetch, "expected", "landed", "missing_offsets", complete.alias("complete")
    )


def statistics_trends(responses: DataFrame) -> DataFrame:
    """Per title and statistics run: followers, average rating, and their change since the title's last entry."""
    stats = statistics_entries(responses, carry=["batch_no"])
    latest = keep_last(stats, ["manga_id", "pulled_at"], ["batch_no"])
    typed = staging.stage_statistics(latest).select("manga_id", "pulled_at", "follows", "rating_average")
    runs = Window.partitionBy("manga_id").orderBy("pulled_at")
    return typed.select(
        "*",
        (F.col("follows").cast("bigint") - F.lag("follows").over(runs)).alias("follows_change"),
        (F.col("rating_average") - F.lag("rating_average").over(runs)).cast("decimal(6,2)").alias("rating_change"),
    )


def title_states(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Some columns of every title at every time it was fetched: ``manga_id``, ``pulled_at`` and the columns."""
    occurrences = raw.title_occurrences(pages)
    staged = staging.stage_manga(occurrences, derived.DEFAULT_NOW, carry=raw.TITLE_ORDER)
    states = keep_last(staged.select("manga_id", *columns, *raw.TITLE_ORDER), ["manga_id", "pulled_at"], raw.TITLE_ORDER[1:])
    return states.select("manga_id", "pulled_at", *columns)


def title_history(pages: DataFrame) -> DataFrame:
    """Every version of every title with the time it was valid; ``valid_to`` is NULL for the current one."""
    states = title_states(pages, VERSIONED)
    in_time = Window.partitionBy("manga_id").orderBy("pulled_at")
    values = F.struct(*VERSIONED)
    begun = states.withColumn("_new", ~F.lag(values).over(in_time).eqNullSafe(values)).filter("_new")
    return begun.select(
        "manga_id", F.col("pulled_at").alias("valid_from"), F.lead("pulled_at").over(in_time).alias("valid_to"), *VERSIONED
    )


def suggest_titles(titles: DataFrame, follows: DataFrame) -> DataFrame:
    """Titles that the reader doesn't follow, scored by the mean rating of followed titles with the same tags.

    A title's score is the mean over its tags that some rated title has;
    titles without such a tag are left out. Best first.
    """
    mine = follows.select("manga_id", "rating", F.lit(True).alias("followed"))
    tagged = titles.select("manga_id", "title", F.explode(F.array_distinct("tags")).alias("tag")).filter("tag IS NOT NULL")
    # Read twice below: once for the ratings, once for the titles to score.
    tagged = cut_lineage(tagged.join(mine, "manga_id", "left"))
    tastes = tagged.filter("rating IS NOT NULL").groupBy("tag").agg(F.avg("rating").alias("taste"))
    scored = tagged.filter("followed IS NULL").join(tastes, "tag").groupBy("manga_id").agg(
        F.max("title").alias("title"), F.avg("taste").alias("score"), F.count("*").alias("matched_tags")
    )
    return scored.orderBy(F.col("score").desc(), "manga_id")


# -- runs over a folder of landed inputs -------------------------------------------
def run_fetch_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetch_completeness(read_input(spark, source_dir, "title_pages"))


def run_statistics_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return statistics_trends(read_input(spark, source_dir, "stat_responses"))


def run_title_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_history(read_input(spark, source_dir, "title_pages"))


def run_suggest_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return suggest_titles(derived.title_fields(spark, source_dir, ["title", "tags"]), follows_from(spark, source_dir))
