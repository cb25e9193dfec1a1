"""Unpacking landed API responses into one row per record or entry.

Every function here is a narrow transformation (``from_json`` plus
``posexplode``/``explode``): it runs where the data lies, with no shuffle.
Bodies are parsed once with a declared schema; records stay JSON text so that
staging can parse them with their own schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstack import schemas


def with_page_data(pages: DataFrame) -> DataFrame:
    """Add ``_data``: the body's ``data`` array, NULL when the body has none."""
    return pages.withColumn("_data", F.from_json("body", schemas.PAGE_BODY)["data"])


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``data`` array.

    Columns: the page's window_start, page_offset and pulled_at, the element's
    0-based ``position``, its ``record_id`` (NULL when absent) and the element
    as JSON text. Pages without a ``data`` array give no rows; see
    :func:`rejected_pages`.
    """
    parsed = with_page_data(pages)
    exploded = parsed.select(
        "window_start", "page_offset", "pulled_at",
        F.posexplode("_data").alias("position", "record"),
    )
    return exploded.select(
        "window_start", "page_offset", "pulled_at",
        F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").alias("record_id"),
        "record",
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON object with a ``data`` array, with their coordinates."""
    parsed = with_page_data(pages)
    return parsed.filter(F.col("_data").isNull()).select(
        "window_start", "page_offset", "pulled_at", "body"
    )


def statistics_entries(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per key of each body's ``statistics`` object: (manga_id, payload, pulled_at).

    A body without a ``statistics`` object gives nothing. Response columns named in ``carry`` follow.
    """
    parsed = responses.select(
        "pulled_at", F.from_json("body", schemas.STATISTICS_BODY)["statistics"].alias("_stats"), *carry
    )
    return parsed.select(
        F.explode("_stats").alias("manga_id", "payload"), "pulled_at", *carry
    )


def failed_statistics(responses: DataFrame) -> DataFrame:
    """Statistics responses without a ``statistics`` object (errors, rate limits)."""
    stats = F.from_json("body", schemas.STATISTICS_BODY)["statistics"]
    return responses.filter(stats.isNull())


def unpack_follows(pages: DataFrame) -> DataFrame:
    """One row per followed record: synced_at, page_offset, position, manga_id, title.

    A page without ``data`` simply gives no rows.
    """
    from panelstack.functions.payload import display_title

    parsed = pages.select(
        "synced_at", "page_offset",
        F.posexplode(F.from_json("body", schemas.PAGE_BODY)["data"]).alias("position", "record"),
    )
    rec = F.from_json("record", schemas.FOLLOW_RECORD)
    return parsed.select(
        "synced_at", "page_offset",
        F.col("position").cast("int").alias("position"),
        rec["id"].alias("manga_id"),
        display_title(rec["attributes"]["title"]).alias("title"),
    )


def unpack_ratings(responses: DataFrame) -> DataFrame:
    """One row per key of each body's ``ratings`` object.

    Columns: synced_at, batch_no, manga_id, rating (int) and rated_at (NULL
    when ``createdAt`` is empty or absent). A ``ratings`` value that is not an
    object, such as ``[]``, gives nothing.
    """
    parsed = responses.select(
        "synced_at", "batch_no",
        F.explode(F.from_json("body", schemas.RATINGS_BODY)["ratings"]).alias("manga_id", "entry"),
    )
    entry = F.from_json("entry", schemas.RATING_ENTRY)
    return parsed.select(
        "synced_at", "batch_no", "manga_id",
        entry["rating"].cast("int").alias("rating"),
        F.nullif(entry["createdAt"], F.lit("")).cast("timestamp").alias("rated_at"),
    )
