"""Staging: flatten raw JSON payloads into typed tables.

Each staging function is one ``from_json`` and one ``select`` over the raw
table: a narrow, map-only stage with no shuffle, so it scales with the number
of input files. Incremental runs transform only the raw rows pulled after
the staged table's high-water mark (:func:`delta`) and merge them by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.functions import payload as P

DEFAULT_SOURCE = "catalog"
DEFAULT_COVER_BASE = "https://covers.example.org/covers"


def stage_manga(
    raw_titles: DataFrame,
    now: dt.datetime,
    source_name: str = DEFAULT_SOURCE,
    cover_base: str = DEFAULT_COVER_BASE,
    ingested_at: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The 17-column staged title table from raw title rows (one per record).

    ``ingested_at`` is ``now`` unless an expression over the raw row (such as
    its ``pulled_at``) is given. Columns of the raw row named in ``carry`` follow.
    """
    rec = F.from_json("payload", schemas.MANGA_RECORD)
    loaded = F.lit(now).cast("timestamp") if ingested_at is None else ingested_at.cast("timestamp")
    parsed = raw_titles.select(rec.alias("r"), loaded.alias("_ingested_at"), *carry)
    a = F.col("r.attributes")
    rels = F.col("r.relationships")
    mid = F.col("r.id")
    return parsed.select(
        mid.alias("manga_id"),
        F.lit(source_name).alias("source"),
        P.localized(a["title"], "en", "ja-ro").alias("title"),
        a["title"].getItem("ja-ro").alias("title_japanese"),
        a["altTitles"].alias("alt_titles"),
        P.localized(a["description"], "en", "ja").alias("description"),
        a["originalLanguage"].alias("original_language"),
        a["status"].alias("status"),
        P.blank_to_null(a["year"]).cast("int").alias("year"),
        a["contentRating"].alias("content_rating"),
        P.tag_names(a["tags"]).alias("tags"),
        P.related_names(rels, "author").alias("authors"),
        P.related_names(rels, "artist").alias("artists"),
        P.cover_url(mid, rels, cover_base).alias("cover_url"),
        P.to_instant(a["createdAt"]).alias("created_at_source"),
        P.to_instant(a["updatedAt"]).alias("updated_at_source"),
        F.col("_ingested_at").alias("ingested_at"),
        *carry,
    )


def stage_chapters(raw_chapters: DataFrame, now: dt.datetime, ingested_at: Column | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """The 15-column staged chapter table from raw chapter rows (one per chapter), then the ``carry`` columns."""
    rec = F.from_json("payload", schemas.CHAPTER_RECORD)
    loaded = F.lit(now).cast("timestamp") if ingested_at is None else ingested_at.cast("timestamp")
    parsed = raw_chapters.select(rec.alias("r"), loaded.alias("_ingested_at"), *carry)
    a = F.col("r.attributes")
    rels = F.col("r.relationships")
    return parsed.select(
        F.col("r.id").alias("chapter_id"),
        P.first_related_id(rels, "manga").alias("manga_id"),
        a["volume"].alias("volume"),
        P.blank_to_null(a["chapter"]).alias("chapter_number"),
        P.blank_to_null(a["title"]).alias("title"),
        a["translatedLanguage"].alias("language"),
        a["isUnavailable"].cast("boolean").alias("is_unavailable"),
        a["pages"].cast("int").alias("pages"),
        P.first_related_name(rels, "scanlation_group").alias("scanlation_group"),
        P.to_instant(a["publishAt"]).alias("published_at"),
        P.to_instant(a["readableAt"]).alias("readable_at"),
        P.to_instant(a["createdAt"]).alias("created_at_source"),
        P.to_instant(a["updatedAt"]).alias("updated_at_source"),
        P.blank_to_null(a["externalUrl"]).alias("external_url"),
        F.col("_ingested_at").alias("ingested_at"),
        *carry,
    )


def stage_statistics(raw_statistics: DataFrame) -> DataFrame:
    """The typed statistics table from raw statistics rows (one per title).

    Ratings are copied as written and rounded half away from zero to two
    decimals; nothing is recomputed from the distribution.
    """
    rec = F.from_json("payload", schemas.STATISTICS_ENTRY)
    parsed = raw_statistics.select("manga_id", "pulled_at", rec.alias("s"))
    return parsed.select(
        "manga_id",
        P.blank_to_null(F.col("s.rating.average")).cast("decimal(5,2)").alias("rating_average"),
        P.blank_to_null(F.col("s.rating.bayesian")).cast("decimal(5,2)").alias("rating_bayesian"),
        F.col("s.rating.distribution").alias("rating_distribution"),
        P.blank_to_null(F.col("s.follows")).cast("int").alias("follows"),
        P.blank_to_null(F.col("s.comments.repliesCount")).cast("int").alias("comments_count"),
        "pulled_at",
    )


def delta(raw: DataFrame, mark: dt.datetime | None, column: str = "pulled_at") -> DataFrame:
    """Raw rows pulled strictly after the high-water ``mark``; all rows when it is None.

    The mark is a literal, so the predicate reaches the Parquet scan and
    row groups older than the mark are skipped by their min/max statistics.
    """
    if mark is None:
        return raw
    return raw.filter(F.col(column) > F.lit(mark).cast("timestamp"))


def high_water(df: DataFrame, column: str) -> dt.datetime | None:
    """Greatest value of ``column``; None for an empty table."""
    return df.agg(F.max(column)).first()[0]
