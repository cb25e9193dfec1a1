"""Fetch windows over creation time, their splitting, and the records of one window.

The source serves at most ``cap`` records per query window, so a window
holding ``cap`` or more records is halved until every window fits.
:func:`split_windows` computes the whole split in one pass: every record
follows its halving path down to the deepest level that can be needed (a
fixed number of steps of a higher-order ``aggregate``), the path nodes are
counted with map-side partial aggregation, and the final windows are the
non-overfull children of overfull nodes. The only data moved is one count
per tree node; the windows never depend on how the records are partitioned.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.operators.ranking import with_position
from panelstack.plans import derived
from panelstack.plans.cursors import DEFAULT_START
from panelstack.session import cut_lineage
from panelstack.sources.tables import read_input

DEFAULT_END = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
HOUR_US = 3600 * 1_000_000
DAY_US = 24 * HOUR_US


class WindowTooFull(ValueError):
    """A window of ``min_hours`` or less still holds ``cap`` records or more."""


def _micros(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def date_windows(spark: SparkSession, start: dt.datetime, end: dt.datetime, days: int) -> DataFrame:
    """Contiguous half-open windows ``[a, a + days)`` from ``start``, the last clipped to ``end``.

    No window when ``start >= end``. Columns: window_start, window_end (timestamps).
    """
    s, e, step = _micros(start), _micros(end), days * DAY_US
    count = max(0, math.ceil((e - s) / step)) if e > s else 0
    idx = spark.range(count)
    a = F.lit(s) + F.col("id") * F.lit(step)
    return idx.select(
        F.timestamp_micros(a).alias("window_start"),
        F.timestamp_micros(F.least(a + F.lit(step), F.lit(e))).alias("window_end"),
    )


def split_windows(
    spark: SparkSession,
    created: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    days: int = 7,
    cap: int = 10000,
    min_hours: float = 1,
) -> DataFrame:
    """Final fetch windows with their record counts (0 allowed); they tile ``[start, end)``.

    ``created`` has one row per record with a timestamp column ``created_at``;
    records without it or outside ``[start, end)`` count nowhere.
    """
    s, e, step = _micros(start), _micros(end), days * DAY_US
    min_len = int(min_hours * HOUR_US)
    # Deepest level that can be needed: below it every window is no longer than min_hours.
    depth = max(1, math.ceil(math.log2(max(step, 1) / max(min_len, 1))) + 1)

    ts = F.unix_micros(F.col("created_at"))
    recs = created.filter((ts >= F.lit(s)) & (ts < F.lit(e))).select(ts.alias("t"))
    a0 = F.lit(s) + F.floor((F.col("t") - F.lit(s)) / F.lit(step)).cast("bigint") * F.lit(step)
    path = recs.select("t", a0.alias("a0"), F.least(a0 + F.lit(step), F.lit(e)).alias("b0"))
    # Follow each record down the halving tree, one level per column pair.
    for k in range(1, depth + 1):
        a, b = F.col(f"a{k - 1}"), F.col(f"b{k - 1}")
        mid = a + F.floor((b - a) / 2).cast("bigint")
        lower = F.col("t") < mid
        path = path.select("*", F.when(lower, a).otherwise(mid).alias(f"a{k}"),
                           F.when(lower, mid).otherwise(b).alias(f"b{k}"))
    levels = F.array(*[
        F.struct(F.lit(k).alias("level"), F.col(f"a{k}").alias("a"), F.col(f"b{k}").alias("b"))
        for k in range(depth + 1)
    ])
    nodes = path.select(F.explode(levels).alias("w")).groupBy(
        F.col("w.level").alias("level"), F.col("w.a").alias("a"), F.col("w.b").alias("b")
    ).agg(F.count(F.lit(1)).alias("records"))
    # One row per non-empty tree node: small, and read twice below, so it is
    # computed once and its lineage cut in the shared checkpoint folder.
    nodes = cut_lineage(nodes)

    overfull = nodes.filter(F.col("records") >= cap)
    too_small = overfull.filter((F.col("b") - F.col("a")) <= F.lit(min_len)).first()
    if too_small is not None:
        raise WindowTooFull(
            f"window starting at {too_small['a']} us holds {too_small['records']} records (cap {cap})"
        )

    children = overfull.select(
        (F.col("level") + 1).alias("level"),
        F.col("a"), F.col("b"),
        (F.col("a") + F.floor((F.col("b") - F.col("a")) / 2).cast("bigint")).alias("m"),
    )
    halves = children.select("level", "a", F.col("m").alias("b")).unionByName(
        children.select("level", F.col("m").alias("a"), "b")
    )
    tops = date_windows(spark, start, end, days).select(
        F.lit(0).alias("level"),
        F.unix_micros("window_start").alias("a"),
        F.unix_micros("window_end").alias("b"),
    )
    candidates = tops.unionByName(halves)
    counted = candidates.join(nodes, ["level", "a", "b"], "left").select(
        "a", "b", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )
    final = counted.filter(F.col("records") < cap)
    return final.select(
        F.timestamp_micros("a").alias("window_start"),
        F.timestamp_micros("b").alias("window_end"),
        "records",
    )


def chapter_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest pull per chapter with its creation time and language; nothing else is shuffled."""
    staged = derived.chapter_fields(spark, source_dir, ["created_at_source", "language"])
    return staged.select("chapter_id", F.col("created_at_source").alias("created_at"), "language")


def window_records(created: DataFrame, window_start: dt.datetime, window_end: dt.datetime,
                   language: str = "en", max_records: int | None = None) -> DataFrame:
    """Records of one window in one language, in creation order, optionally the first N only."""
    ts = F.col("created_at")
    kept = created.filter(
        (ts >= F.lit(window_start).cast("timestamp")) & (ts < F.lit(window_end).cast("timestamp"))
        & (F.col("language") == F.lit(language))
    ).select("chapter_id", "created_at")
    ranked = with_position(kept, [F.col("created_at").asc(), F.col("chapter_id").asc()])
    if max_records is not None:
        ranked = ranked.filter(F.col("position") <= F.lit(int(max_records)))
    return ranked.select("position", "chapter_id", "created_at")


def first_records(created: DataFrame, start: dt.datetime, end: dt.datetime, max_records: int,
                  language: str = "en", days: int = 7) -> DataFrame:
    """The first ``max_records`` records of ``[start, end)`` in creation order, ties by id, read window by window.

    A load with a cap takes whole windows as long as they fit and cuts the next
    one. Running sums over the windows' counts tell which one that is, so only
    that window is sorted, however many records come before it.
    """
    s, e, step = _micros(start), _micros(end), days * DAY_US
    ts = F.unix_micros("created_at")
    kept = created.filter((ts >= F.lit(s)) & (ts < F.lit(e)) & (F.col("language") == F.lit(language)))
    window = F.floor((ts - F.lit(s)) / F.lit(step)).cast("bigint")
    kept = cut_lineage(kept.select("chapter_id", "created_at", window.alias("_window")))
    # One row per window.
    upto = F.sum("count").over(Window.orderBy("_window"))
    sums = kept.groupBy("_window").count().select("_window", upto.alias("upto"), (upto - F.col("count")).alias("before"))
    cut = sums.filter(F.col("upto") > F.lit(max_records)).orderBy("_window").first()
    if cut is None:
        return kept.drop("_window")
    ranked = with_position(kept.filter(F.col("_window") == cut["_window"]), [F.col("created_at").asc(), F.col("chapter_id").asc()])
    last = ranked.filter(F.col("position") <= max_records - cut["before"])
    return kept.filter(F.col("_window") < cut["_window"]).drop("_window").unionByName(last.drop("_window", "position"))


# -- runs over a folder of landed inputs -------------------------------------------
def run_first_records(spark: SparkSession, source_dir: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                      max_records: int = 1000, language: str = "en") -> DataFrame:
    """The records that a load capped at ``max_records`` takes."""
    return first_records(chapter_created(spark, source_dir), start, end, max_records, language)


def run_split_windows(spark: SparkSession, source_dir: str, start: dt.datetime = DEFAULT_START,
                      end: dt.datetime = DEFAULT_END, days: int = 7, cap: int = 10000,
                      min_hours: float = 1) -> DataFrame:
    return split_windows(spark, chapter_created(spark, source_dir), start, end, days, cap, min_hours)


def run_window_records(spark: SparkSession, source_dir: str,
                       window_start: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc),
                       window_end: dt.datetime = dt.datetime(2026, 12, 8, tzinfo=dt.timezone.utc),
                       language: str = "en", max_records: int | None = None) -> DataFrame:
    return window_records(chapter_created(spark, source_dir), window_start, window_end, language, max_records)


def key_batches(ids: DataFrame, size: int = 100) -> DataFrame:
    """Sorted distinct ids cut into request batches of at most ``size``: (manga_id, batch_no)."""
    distinct = ids.select("manga_id").filter(F.col("manga_id").isNotNull()).distinct()
    ranked = with_position(distinct, [F.col("manga_id").asc()], "_r")
    return ranked.select("manga_id", F.floor((F.col("_r") - 1) / F.lit(size)).cast("bigint").alias("batch_no"))


def run_key_batches(spark: SparkSession, source_dir: str, size: int = 100) -> DataFrame:
    from panelstack.plans.raw import latest_titles

    return key_batches(latest_titles(read_input(spark, source_dir, "title_pages")), size)
