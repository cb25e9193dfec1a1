"""What happens when a step fails, writers meet, or tables are large. All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelstack.operators.percentiles import exact_percentiles
from panelstack.operators.ranking import with_position
from panelstack.plans import raw, refresh, staging
from panelstack.plans.cursors import CursorStore
from panelstack.sources.server_log import parse_server_log
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

T0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_positions_of_a_large_table_are_complete(spark, exchange_reuse):
    rows = 1_000_000
    frame = spark.range(rows).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    placed = with_position(frame, [F.col("key").asc()])
    found = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (rows, rows, 1, rows)


def test_percentiles_of_a_large_group_are_exact(spark, exchange_reuse):
    frame = spark.range(1_000_001).select(F.lit("/x").alias("path"), F.pmod(F.col("id") * 7, F.lit(1_000_001)).alias("d"))
    row = exact_percentiles(frame, "path", "d", [0.5, 0.95, 0.99]).first()
    assert [float(row[name]) for name in ("p50", "p95", "p99")] == [500_000, 950_000, 990_000]


def pulls(spark, pages: str = "3"):
    payload = (
        '{"id":"c1","type":"chapter","attributes":{"chapter":"1","translatedLanguage":"en","pages":%s,'
        '"createdAt":"2026-12-02T00:00:00+00:00","publishAt":"2026-12-02T00:00:00+00:00",'
        '"readableAt":"2026-12-02T00:00:00+00:00","updatedAt":"2026-12-02T00:00:00+00:00"},"relationships":[]}' % pages
    )
    return spark.createDataFrame([("c1", "m1", NOW, payload)], "chapter_id string, manga_id string, pulled_at timestamp, payload string")


@pytest.mark.parametrize("character", ["\u2028", "\u0085", "\r"])
def test_log_messages_may_hold_any_character(spark, character):
    line = f"2026-12-01 00:00:00 UTC [7] user=u db=d app=a client=c LOG:  duration: 5.0 ms  statement: select{character}1"
    found = parse_server_log(spark.createDataFrame([(line,)], "line string")).first()
    assert found.statement == f"select{character}1"


def test_title_backfill_replaces_both_tables(spark, data_root, scratch_dir):
    source = f"{data_root}/odd"
    pages = read_input(spark, source, "title_pages")
    staged = refresh.run_backfill_titles(spark, source, now=NOW, root=scratch_dir)
    kept = raw.latest_titles(pages.where(F.col("pulled_at") <= F.lit(refresh.DEFAULT_CUT)))
    expected = staging.stage_manga(kept, NOW)
    plain = [name for name in staged.columns if name != "alt_titles"]
    assert staged.select(*plain).exceptAll(expected.select(*plain)).isEmpty() and staged.count() == expected.count()
    warehouse, cursors = Warehouse(spark, scratch_dir), CursorStore(Warehouse(spark, scratch_dir))
    with pytest.raises(raw.LoadRejected):
        refresh.backfill_titles(warehouse, cursors, pages.limit(0), NOW)
    with pytest.raises(raw.LoadRejected):
        refresh.backfill_titles(warehouse, cursors, pages, NOW, "nightly")
    assert warehouse.read("stg_manga").count() == expected.count()
