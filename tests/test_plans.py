"""Physical plans have the shape large inputs need.

Pages are a per-partition top-k, staging is map-only, keep-latest combines
map-side, filters and column pruning reach the Parquet scan, and no Python
runs in the hot path.
"""

import datetime as dt

from panelstack.plans import catalog, derived, logs, raw, refresh, staging
from panelstack.sources.tables import read_input


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_page_is_top_k(spark, data_root):
    plan = plan_text(catalog.run_list_manga(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_staging_is_map_only(spark, data_root):
    latest = read_input(spark, f"{data_root}/sf0.01", "chapter_pulls")
    plan = plan_text(staging.stage_chapters(latest, derived.DEFAULT_NOW))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keep_latest_combines_before_the_shuffle(spark, data_root):
    plan = plan_text(raw.latest_chapters(read_input(spark, f"{data_root}/sf0.01", "chapter_pulls")))
    assert "partial_max_by" in plan


def test_delta_filter_reaches_the_scan(spark, data_root):
    pulls = read_input(spark, f"{data_root}/sf0.01", "chapter_pulls")
    mark = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)
    plan = plan_text(staging.delta(pulls, mark))
    assert "PushedFilters: [IsNotNull(pulled_at), GreaterThan(pulled_at," in plan


def test_reports_read_only_needed_columns(spark, data_root):
    plan = plan_text(logs.run_error_rate(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<path:string,status_code:int>" in plan


def test_no_python_in_any_registered_batch_query(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for run in (catalog.run_recent_chapters, refresh.run_delta_rows, logs.run_latency_percentiles,
                refresh.run_high_water_marks):
        plan = plan_text(run(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
