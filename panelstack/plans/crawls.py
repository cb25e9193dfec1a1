"""Loading a crawl of the title listing window by window, as far as it is complete.

A crawl reads many time windows, and some fail. Its cursor says up to when the
catalogue is known without a hole, so it moves past a window only if all time
before that window has been read too. Windows behind the first gap wait for a
later run. A load that stops halfway continues at its cursor.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.dedup import keep_last
from panelstack.plans import raw
from panelstack.plans.cursors import CursorStore
from panelstack.plans.derived import DEFAULT_NOW
from panelstack.session import cut_lineage, run_folder
from panelstack.sources.remote import WINDOW, page_records, recorded_pages
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

WINDOWS_PER_WRITE = 8


def unbroken_windows(finished: DataFrame, starts: DataFrame) -> DataFrame:
    """The finished windows before which no time is left out since their crawl's start.

    ``finished`` has the columns of ``WINDOW``; ``starts`` has ``crawl_no`` and
    ``crawl_start``. Windows may overlap.
    """
    before = Window.partitionBy("crawl_no").orderBy("window_start", "window_end")
    covered = F.max("window_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    joined = finished.join(starts, "crawl_no")
    gaps = joined.withColumn("_gap", F.col("window_start") > F.coalesce(covered, F.col("crawl_start")))
    open_gaps = F.max("_gap").over(before.rowsBetween(Window.unboundedPreceding, 0))
    return gaps.withColumn("_broken", open_gaps).filter(~F.col("_broken")).select(*finished.columns)


def cursor_name(crawl_no: int) -> str:
    return f"load_crawl_{crawl_no}"


def load_crawl(warehouse: Warehouse, cursors: CursorStore, answers: DataFrame, run_at: dt.datetime,
               windows_per_write: int = WINDOWS_PER_WRITE) -> DataFrame:
    """Upsert the records of every unbroken window into the raw title table, in time order.

    Neighbouring windows are written together, since most are small. After each
    write the crawl's cursor moves to the end of its last window, also when all
    were empty. Windows before the cursor are not loaded again. Returns one row
    per loaded window with its number of records.
    """
    pages = cut_lineage(recorded_pages(answers))
    ids = F.flatten(F.collect_list(F.transform("records", lambda r: r["record_id"])))
    # The source's offset limit bounds the records of a window.
    finished = pages.groupBy(*WINDOW).agg(F.size(F.array_compact(F.array_distinct(ids))).cast("bigint").alias("records"))
    starts = answers.groupBy("crawl_no").agg(F.min("window_start").alias("crawl_start"))
    loaded = cut_lineage(unbroken_windows(finished, starts))

    occurrences = page_records(pages.join(loaded.select(*WINDOW), WINDOW)).select(
        "crawl_no", F.unix_micros("window_start").alias("start_us"), F.unix_micros("window_end").alias("end_us"),
        F.col("record_id").alias("manga_id"), F.col("answered_at").alias("pulled_at"), F.col("record").alias("payload"),
        "window_start", "page_offset", "position",
    )
    # One folder per window, so that each write below reads its own records only.
    folder = run_folder(warehouse.spark, "crawl_records")
    keep_last(occurrences, ["crawl_no", "start_us", "end_us", "manga_id"], raw.TITLE_ORDER).write.partitionBy(
        "crawl_no", "start_us", "end_us"
    ).parquet(folder)
    steps = loaded.select(*WINDOW, "records", F.unix_micros("window_start").alias("start_us"), F.unix_micros("window_end").alias("end_us"))
    # One row per window of the crawl plan, not per record.
    for crawl_no, own in itertools.groupby(steps.orderBy("crawl_no", "window_end", "window_start").collect(), lambda step: step.crawl_no):
        reached = cursors.get(cursor_name(crawl_no))
        left = [step for step in own if reached is None or step.window_end >= reached]
        for first in range(0, len(left), windows_per_write):
            write = left[first : first + windows_per_write]
            paths = [f"{folder}/crawl_no={crawl_no}/start_us={step.start_us}/end_us={step.end_us}" for step in write if step.records]
            if paths:
                records = warehouse.spark.read.schema(schemas.RAW_TITLES).parquet(*paths)
                raw.merge_titles(warehouse, keep_last(records, ["manga_id"], raw.TITLE_ORDER))
            cursors.put(cursor_name(crawl_no), write[-1].window_end, run_at)
    return loaded.select(*WINDOW, "records")


def run_load_crawl(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Load the recorded crawls as far as they are complete."""
    warehouse = Warehouse(spark, root or run_folder(spark, "load_crawl"))
    return load_crawl(warehouse, CursorStore(warehouse), read_input(spark, source_dir, "source_pages"), now)
