"""Catalogue queries: filtered, ordered pages of titles and chapters, and their totals.

Every sort states its NULL order and ends with the key, so pages are stable
and concatenate to the full order. Pages plan as a per-partition top-k with
one merge; totals are one global count with partial aggregation.
"""

from __future__ import annotations

import functools
import string
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.paging import (
    available,
    check_page,
    has_tag,
    paginate,
    where_optional,
)
from panelstack.operators.ranking import with_position
from panelstack.plans import derived, raw, staging
from panelstack.sources.tables import read_input

DEFAULT_STATUS = "ongoing"
DEFAULT_TAG = "Horror"


def by_title() -> list:
    """Title ascending by code point, NULL titles last, then id."""
    return [F.col("title").asc_nulls_last(), F.col("manga_id").asc()]


def oldest_first() -> list:
    """Publication time ascending, NULL last, then id."""
    return [F.col("published_at").asc_nulls_last(), F.col("chapter_id").asc()]


def newest_first() -> list:
    """Publication time descending, so NULL comes first, then id."""
    return [F.col("published_at").desc_nulls_first(), F.col("chapter_id").asc()]


@functools.cache
def _letter_map() -> tuple[str, str]:
    """All characters whose canonical decomposition begins with a Latin letter, and those letters in upper case."""
    first = {chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in range(0x3000)}
    letters = {own: base.upper() for own, base in first.items() if base in string.ascii_letters}
    return "".join(letters), "".join(letters.values())


def title_index(titles: DataFrame) -> DataFrame:
    """Every title in linguistic order, with its place and the letter it stands under.

    Base letters decide first, then accents, then case, whatever the title's
    language. Spaces around a title don't count. Titles that begin with no Latin
    letter stand under ``#``; missing and blank ones come last, without a letter.
    """
    named = titles.select("manga_id", "title", F.nullif(F.trim("title"), F.lit("")).alias("_name"))
    order = [F.collate("_name", "UNICODE").asc_nulls_last(), F.col("manga_id").asc()]
    letter = F.translate(F.left("_name", F.lit(1)), *_letter_map())
    letter = F.when(letter.rlike("^[A-Z]"), letter).when(F.col("_name").isNotNull(), "#")
    return with_position(named, order).select("position", letter.alias("letter"), "manga_id", "title")


def matching_manga(staged: DataFrame, status: str | None, tag: str | None, content_rating: str | None) -> DataFrame:
    """Staged titles passing the optional status, tag and content-rating filters."""
    kept = where_optional(staged, {"status": status, "content_rating": content_rating})
    return kept.filter(has_tag(tag))


def list_manga(
    staged: DataFrame,
    status: str | None = DEFAULT_STATUS,
    tag: str | None = DEFAULT_TAG,
    content_rating: str | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """One page of title summaries ordered by title (NULL titles last), then id."""
    check_page(limit, offset)
    kept = matching_manga(staged, status, tag, content_rating).select(*schemas.MANGA_SUMMARY)
    page = paginate(kept, by_title(), limit, offset)
    return page.select("position", *schemas.MANGA_SUMMARY)


def count_total(df: DataFrame) -> DataFrame:
    """One row: the number of rows, counted before paging."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def list_manga_total(
    staged: DataFrame,
    status: str | None = DEFAULT_STATUS,
    tag: str | None = DEFAULT_TAG,
    content_rating: str | None = None,
) -> DataFrame:
    return count_total(matching_manga(staged, status, tag, content_rating).select("manga_id"))


def get_manga(staged: DataFrame, manga_id: str) -> DataFrame:
    """The staged row of one title, all 17 columns; no row for an unknown id."""
    return staged.filter(F.col("manga_id") == F.lit(manga_id)).select(*schemas.MANGA_DETAIL)


def manga_chapters(staged_chapters: DataFrame, manga_id: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of a title's chapters, oldest first, unavailable ones included."""
    check_page(limit, offset)
    kept = staged_chapters.filter(F.col("manga_id") == F.lit(manga_id)).select(*schemas.CHAPTER_VIEW)
    return paginate(kept, oldest_first(), limit, offset).select("position", *schemas.CHAPTER_VIEW)


def manga_chapters_total(staged_chapters: DataFrame, manga_id: str) -> DataFrame:
    return count_total(staged_chapters.filter(F.col("manga_id") == F.lit(manga_id)).select("chapter_id"))


def recent_chapters(staged_chapters: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of available chapters, newest first (NULL publication times first)."""
    check_page(limit, offset)
    kept = staged_chapters.filter(available()).select(*schemas.CHAPTER_VIEW)
    return paginate(kept, newest_first(), limit, offset).select("position", *schemas.CHAPTER_VIEW)


def recent_chapters_total(staged_chapters: DataFrame) -> DataFrame:
    return count_total(staged_chapters.filter(available()).select("chapter_id"))


# -- runs over a folder of landed inputs -------------------------------------------
def run_list_manga(spark: SparkSession, source_dir: str, status=DEFAULT_STATUS, tag=DEFAULT_TAG,
                   content_rating=None, limit=20, offset=0) -> DataFrame:
    titles = derived.title_fields(spark, source_dir, schemas.MANGA_SUMMARY[1:])
    return list_manga(titles, status, tag, content_rating, limit, offset)


def run_list_manga_total(spark: SparkSession, source_dir: str, status=DEFAULT_STATUS, tag=DEFAULT_TAG,
                         content_rating=None) -> DataFrame:
    titles = derived.title_fields(spark, source_dir, ["status", "content_rating", "tags"])
    return list_manga_total(titles, status, tag, content_rating)


def run_get_manga(spark: SparkSession, source_dir: str, manga_id: str | None = None) -> DataFrame:
    """Detail lookup; without an id, looks up the title whose id sorts first."""
    if manga_id is None:
        pages = read_input(spark, source_dir, "title_pages")
        manga_id = raw.title_occurrences(pages).agg(F.min("manga_id")).first()[0] or ""
    latest = derived.raw_titles(spark, source_dir, manga_id)
    return get_manga(staging.stage_manga(latest, derived.DEFAULT_NOW), manga_id)


def _busiest_title(chapters: DataFrame) -> str:
    row = (chapters.filter(F.col("manga_id").isNotNull()).groupBy("manga_id").count()
           .orderBy(F.col("count").desc(), F.col("manga_id")).first())
    return "" if row is None else row["manga_id"]


def run_manga_chapters(spark: SparkSession, source_dir: str, manga_id: str | None = None,
                       limit=20, offset=0) -> DataFrame:
    """A title's chapter page; without an id, the title with the most chapters."""
    chapters = derived.chapter_fields(spark, source_dir, schemas.CHAPTER_VIEW[1:])
    if manga_id is None:
        manga_id = _busiest_title(derived.chapter_fields(spark, source_dir, ["manga_id"]))
    return manga_chapters(chapters, manga_id, limit, offset)


def run_manga_chapters_total(spark: SparkSession, source_dir: str, manga_id: str | None = None) -> DataFrame:
    chapters = derived.chapter_fields(spark, source_dir, ["manga_id"])
    if manga_id is None:
        manga_id = _busiest_title(chapters)
    return manga_chapters_total(chapters, manga_id)


def run_recent_chapters(spark: SparkSession, source_dir: str, limit=20, offset=0) -> DataFrame:
    return recent_chapters(derived.chapter_fields(spark, source_dir, schemas.CHAPTER_VIEW[1:]), limit, offset)


def run_recent_chapters_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_chapters_total(derived.chapter_fields(spark, source_dir, ["is_unavailable"]))


def run_title_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_index(derived.title_fields(spark, source_dir, ["title"]))
