"""Laws of the loads: replays change nothing, split batches equal one batch,
incremental staging equals a full build apart from load times."""

import datetime as dt
import tempfile

from compare import spark_rows
from pyspark.sql import functions as F

from panelstack.plans import raw, refresh, staging
from panelstack.plans.cursors import CursorStore
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def fresh_warehouse(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="laws-"))
    return warehouse, CursorStore(warehouse)


def test_title_loads_split_by_pull_time_equal_one_load(spark, data_root):
    pages = read_input(spark, f"{data_root}/odd", "title_pages")
    times = sorted({r.pulled_at for r in pages.select("pulled_at").distinct().collect()})
    cut = times[len(times) // 2]
    whole, cursors = fresh_warehouse(spark)
    one = raw.load_titles(whole, pages, cursors, NOW)
    split, cursors2 = fresh_warehouse(spark)
    raw.load_titles(split, pages.filter(F.col("pulled_at") <= F.lit(cut)), cursors2, NOW)
    two = raw.load_titles(split, pages.filter(F.col("pulled_at") > F.lit(cut)), cursors2, NOW)
    again = raw.load_titles(split, pages, cursors2, NOW)
    cols = raw.RAW_TITLE_COLUMNS
    assert spark_rows(one.select(*cols)) == spark_rows(two.select(*cols)) == spark_rows(again.select(*cols))
    assert cursors.get("load_manga") == cursors2.get("load_manga")


def test_chapter_loads_in_any_order_equal_one_load(spark, data_root):
    pulls = read_input(spark, f"{data_root}/odd", "chapter_pulls")
    cut = F.lit("2026-12-12").cast("timestamp")
    whole, cursors = fresh_warehouse(spark)
    one = raw.load_chapters(whole, pulls, cursors, NOW)
    late_first, cursors2 = fresh_warehouse(spark)
    raw.load_chapters(late_first, pulls.filter(F.col("pulled_at") > cut), cursors2, NOW)
    two = raw.load_chapters(late_first, pulls.filter(F.col("pulled_at") <= cut), cursors2, NOW)
    assert spark_rows(one) == spark_rows(two)


def test_incremental_staging_equals_full_build_apart_from_load_time(spark, data_root):
    source = f"{data_root}/sf0.01"
    incremental = refresh.run_incremental_stage_chapters(spark, source).drop("ingested_at")
    full = staging.stage_chapters(raw.latest_chapters(read_input(spark, source, "chapter_pulls")), NOW)
    assert spark_rows(incremental) == spark_rows(full.drop("ingested_at"))
