"""Reading fetch windows from a remote paged source or its recorded answers, and running SQL files.

:func:`read_windows` is the one place where Python runs on executors: each
task pages through its windows with a caller-supplied ``fetch_page``
function (the HTTP client, with its own retries and pacing). Windows are
spread over at most ``max_tasks`` tasks, which bounds how many requests run
against the source at once. :func:`read_recorded` gives the same records from
the answers that a crawl kept, entirely with DataFrame operations.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.functions.payload import to_instant
from panelstack.operators.dedup import keep_last
from panelstack.session import cut_lineage
from panelstack.sources.pages import with_page_data
from panelstack.sources.tables import read_input

# The source answers no request at this record offset or beyond.
OFFSET_LIMIT = 10_000
PAGE_SIZE = 100
# fetch_page(window_start, window_end, offset, limit) -> list of records (dicts or JSON text)
FetchPage = Callable[[dt.datetime, dt.datetime, int, int], list]

WINDOW_RECORDS = (
    "window_start timestamp, window_end timestamp, page_offset int, position int, "
    "record_id string, created_at string, record string"
)


def _created(record: Mapping) -> str | None:
    attrs = record.get("attributes") or {}
    return attrs.get("createdAt") if isinstance(attrs, Mapping) else None


def _parse_instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _as_utc(value) -> dt.datetime:
    ts = pd.Timestamp(value)
    ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
    return ts.to_pydatetime()


class WindowStuck(RuntimeError):
    """More records share one creation time than the source serves for one start time."""


def window_pages(start: dt.datetime, end: dt.datetime, fetch_page: FetchPage, page_size: int,
                 offset_limit: int = OFFSET_LIMIT) -> Iterator[list[tuple]]:
    """Records of one window in creation order, one list per page.

    Stops at an empty or short page, or at the first record created at or
    after the window end. Records without a creation time are kept. Where the
    source's offset limit is reached, the window is split at the last creation
    time seen and the rest is read as a window of its own, without repeats. An
    empty window yields one row without a record, so it is still reported.
    """
    begin, base, offset = start, 0, 0
    last, at_last, known = None, set(), set()
    emitted = False
    while True:
        page = fetch_page(begin, end, offset, page_size) or []
        stop = len(page) < page_size
        rows = []
        for pos, item in enumerate(page):
            record = json.loads(item) if isinstance(item, str) else item
            created = _created(record)
            instant = None if created is None else _parse_instant(created)
            if instant is not None and instant >= end:
                stop = True
                break
            if instant is not None and instant != last:
                last, at_last = instant, set()
            at_last.add(record.get("id"))
            if record.get("id") not in known:
                rows.append((base + offset, pos, record.get("id"), created, json.dumps(record, ensure_ascii=False)))
        if rows:
            emitted = True
            yield rows
        if stop:
            break
        offset += page_size
        if offset >= offset_limit:
            if last is None or last <= begin:
                raise WindowStuck(f"{offset_limit} records or more from {begin} on share one creation time")
            begin, base, offset, known = last, base + offset, 0, set(at_last)
    if not emitted:
        yield [(None, None, None, None, None)]


def read_windows(windows: DataFrame, fetch_page: FetchPage, page_size: int = 100,
                 max_tasks: int = 4, offset_limit: int = OFFSET_LIMIT) -> DataFrame:
    """One row per fetched record (or per empty window) for every window of ``windows``.

    ``windows`` has ``window_start`` and ``window_end``. ``fetch_page`` must be
    picklable; it runs inside the tasks, which hold one page at a time.
    """
    columns = [part.split(" ")[0] for part in WINDOW_RECORDS.split(", ")]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end in zip(batch["window_start"], batch["window_end"]):
                for rows in window_pages(_as_utc(start), _as_utc(end), fetch_page, page_size, offset_limit):
                    frame = pd.DataFrame([(start, end, *row) for row in rows], columns=columns)
                    yield frame.astype({"page_offset": "Int32", "position": "Int32"})

    spread = windows.select("window_start", "window_end").repartition(max_tasks)
    return spread.mapInPandas(fetch, WINDOW_RECORDS)


WINDOW = ["crawl_no", "window_start", "window_end"]


def recorded_pages(answers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages of every finished window of every crawl, each up to the window's end.

    Of the answers to one request, the last one with a ``data`` array counts.
    Pages are read in order until a short one, or until a record created at or
    after the window end. A window that ends nowhere, because a page is missing
    or the source's offset limit cuts it off, isn't finished and gives no rows.
    Each finished window has at least one page, though maybe without records.
    Columns: the window, ``page_offset``, ``answered_at`` and ``records``.
    """
    good = with_page_data(answers).filter(F.col("_data").isNotNull())
    latest = keep_last(good.select(*WINDOW, "page_offset", "answered_at", "_data"), [*WINDOW, "page_offset"], ["answered_at"])
    records = F.transform("_data", lambda text: F.struct(
        F.get_json_object(text, "$.id").alias("record_id"),
        to_instant(F.get_json_object(text, "$.attributes.createdAt")).alias("created_at"),
        text.alias("record"),
    ))
    pages = latest.select(*WINDOW, "page_offset", "answered_at", records.alias("records"))
    late = F.transform("records", lambda r: F.coalesce(r["created_at"] >= F.col("window_end"), F.lit(False)))
    read = F.when(F.array_contains(late, True), F.array_position(late, True) - 1).otherwise(F.size("records")).cast("int")
    # Stored, since the windows' ends are found first and the pages read after that.
    pages = cut_lineage(pages.withColumn("_read", read))
    asked = Window.partitionBy(*WINDOW).orderBy("page_offset")
    ends = F.col("_read") < page_size
    reached = pages.select(*WINDOW, "page_offset", ends.alias("_ends"), (F.row_number().over(asked) - 1).alias("_place"))
    reached = reached.filter(F.col("_ends") & (F.col("page_offset") == F.col("_place") * page_size))
    last = reached.groupBy(*WINDOW).agg(F.min("page_offset").alias("_last"))
    found = pages.join(last, WINDOW).filter(F.col("page_offset") <= F.col("_last"))
    return found.select(*WINDOW, "page_offset", "answered_at", F.slice("records", F.lit(1), F.col("_read")).alias("records"))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record with an id on the given pages, with its place."""
    place = [*WINDOW, "page_offset", "answered_at"]
    rows = pages.select(*place, F.posexplode("records").alias("position", "_r"))
    return rows.select(*place, "position", "_r.*").filter(F.col("record_id").isNotNull())


def read_recorded(answers: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The records of every finished window of every crawl, from the source's recorded answers.

    Records without a creation time are kept, records without an id are not. A
    record that a crawl met more than once is given once, from its last place.
    """
    records = page_records(recorded_pages(answers, page_size)).drop("answered_at")
    return keep_last(records, ["crawl_no", "record_id"], [*WINDOW[1:], "page_offset", "position"])


def run_read_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The records of all windows that the recorded crawls read."""
    return read_recorded(read_input(spark, source_dir, "source_pages"))


def read_sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame],
             params: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text over the given DataFrames (registered as temporary views).

    Values are bound as named parameters (``:name`` in the text), never
    formatted into it.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(params or {}))


def read_sql_file(spark: SparkSession, path: str, views: Mapping[str, DataFrame],
                  params: Mapping[str, object] | None = None) -> DataFrame:
    with open(path, encoding="utf-8") as handle:
        return read_sql(spark, handle.read(), views, params)
