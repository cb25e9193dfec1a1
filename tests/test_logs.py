"""Server-log parsing, the approximate latency bound and schema tools.

The log lines below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.merge import conform
from panelstack.plans import logs, quality
from panelstack.sources.server_log import app_statements, parse_server_log, slow_statements
from panelstack.sources.tables import read_input

LINES = [
    "2026-12-01 02:01:12 UTC [15016] user=tracker db=catalog app=dbt client=172.18.0.7 LOG:  duration: 1061.5 ms  statement: SELECT 1",
    "2026-12-01 02:01:13 UTC [15017] user=tracker db=catalog app= client=[local] LOG:  duration: 0.176 ms",
    "2026-12-01 02:01:14 UTC [15018] user=metabase db=catalog app=Metabase client=172.18.0.5 ERROR:  relation does not exist",
    "2026-12-01 02:01:15 UTC [15019] user=tracker db=catalog app=dbt client=172.18.0.5 LOG:  statement: select 2",
    "\tSELECT * FROM continued",
    "2026-12-01 09:28:47 UTC [1] LOG:  checkpoint complete: wrote 135 buffers",
    "2026-12-01 02:01:12 UTC [15016] user=tracker db=catalog app=dbt client=172.18.0.7 LOG:  duration: 1061.5 ms  statement: SELECT 1",
]


def parsed(spark):
    return parse_server_log(spark.createDataFrame([(line,) for line in LINES], "line string"))


def test_parse_keeps_only_prefixed_lines(spark):
    rows = parsed(spark).collect()
    assert len(rows) == 5
    first = rows[0]
    assert (first.pid, first.db_user, first.db_name, first.app, first.client, first.level) == (
        15016, "tracker", "catalog", "dbt", "172.18.0.7", "LOG")
    assert first.duration_ms == 1061.5 and first.statement == "SELECT 1"
    assert first.log_time.strftime("%Y-%m-%d %H:%M:%S") == "2026-12-01 02:01:12"
    blank = rows[1]
    assert blank.app == "" and blank.client == "[local]" and blank.statement is None
    error = rows[2]
    assert error.level == "ERROR" and error.duration_ms is None and error.statement is None
    assert rows[3].duration_ms is None and rows[3].statement == "select 2"


def test_slow_and_app_filters_keep_repeats(spark):
    table = parsed(spark)
    assert slow_statements(table).count() == 2
    assert app_statements(table, "dbt").count() == 3
    assert app_statements(table, "").count() == 1


def test_approx_percentiles_respect_rank_error_on_the_log(spark, data_root):
    audit = logs.audit_rows(read_input(spark, f"{data_root}/sf0.01", "request_log"))
    approx = {r.path: r for r in logs.approx_latency_percentiles(audit).collect()}
    values = {}
    for r in audit.select("path", "duration_ms").collect():
        values.setdefault(r.path, []).append(r.duration_ms)
    for path, vals in values.items():
        xs = sorted(v for v in vals if v is not None)
        n = len(xs)
        assert approx[path].calls == len(vals)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            got = approx[path][col]
            if n == 0:
                assert got is None
                continue
            lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got <= hi and got in xs


def test_conform_adds_columns_defaults_and_comments(spark):
    old = spark.createDataFrame([("m", "T", None)], "manga_id string, title string, followed_at timestamp")
    now = F.lit("2026-12-31 00:00:00").cast("timestamp")
    out = conform(old, schemas.FOLLOWS, {"followed_at": now}, {"rating": "Personal rating"})
    row = out.first()
    assert out.columns == schemas.FOLLOWS.fieldNames()
    assert row.rating is None and row.followed_at is not None
    assert out.schema["rating"].metadata == {"comment": "Personal rating"}


def test_schema_drift_report(spark, data_root):
    found = {r.table_name: r for r in quality.run_schema_drift_check(spark, f"{data_root}/sf0.01").collect()}
    changed = ["chapter_number", "created_at_source", "pages", "updated_at_source", "uploader"]
    assert found["stage_chapters"].differences == changed and not found["stage_chapters"].ok
    assert found["stage_manga"].differences == [] and found["stage_manga"].ok and found["stage_manga"].batch_rows > 0


def test_failed_error_checks_stop_a_run(spark):
    def checked(*sources):
        rows = spark.createDataFrame([(str(i), source) for i, source in enumerate(sources)], "manga_id string, source string")
        rules = [quality.nn("manga_id"), quality.accepted("source", quality.SOURCES), quality.accepted("source", ["none"], "warn")]
        return quality.run_checks({"stg_manga": rows}, {"stg_manga": rules})

    passing = quality.enforce(checked("catalog", "catalog", None))
    assert [(r.failures, r.status) for r in passing.collect()] == [(0, "pass"), (0, "pass"), (1, "warn")]
    with pytest.raises(quality.QualityError, match="1 error checks failed: stg_manga.source accepted_values"):
        quality.enforce(checked("catalog", "other"))
