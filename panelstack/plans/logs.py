"""Request-log and statement-log reports, and the audit table.

All reports are grouped aggregations with map-side partial aggregation; the
top-10 reports plan as a per-partition top-k with one merge. Exact
percentiles use the distributed rank method of
:mod:`panelstack.operators.percentiles`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.percentiles import approx_percentiles, exact_percentiles
from panelstack.plans.derived import DEFAULT_NOW
from panelstack.session import run_folder
from panelstack.sources.tables import read_input
from panelstack.warehouse import Warehouse

# Statements of the monitoring query itself are left out of the statement report.
MONITORING_MARKER = "pg_stat_statements"
EXACT = "decimal(38,10)"


def audit_rows(requests: DataFrame) -> DataFrame:
    """Request events as audit rows: ``''`` query strings become NULL; ``day`` is the UTC date."""
    return requests.select(
        "request_id", "ts", "method", "path",
        F.nullif(F.col("query_string"), F.lit("")).alias("query_string"),
        "status_code", "duration_ms", "client_ip", "user_agent",
        F.to_date("ts").alias("day"),
    )


def append_audit(warehouse: Warehouse, requests: DataFrame) -> None:
    """Append request events to the audit table, partitioned by day."""
    warehouse.append("audit_requests", audit_rows(requests), partition_by=["day"])


def request_volume(audit: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """Requests per raw path with ``ts > now - hours``, busiest first."""
    start = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = audit.filter(F.col("ts") > start)
    counted = recent.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    return counted.orderBy(F.col("requests").desc(), F.col("path").asc_nulls_first())


def latency_percentiles(audit: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 of duration_ms per path (one decimal) and calls; worst p95 first."""
    out = exact_percentiles(audit, "path", "duration_ms", [0.5, 0.95, 0.99])
    out = out.select(
        "path", F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"), "calls"
    )
    return out.orderBy(F.col("p95_ms").desc_nulls_last(), F.col("path").asc_nulls_first())


def approx_latency_percentiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Opt-in approximate form of :func:`latency_percentiles` for very large logs."""
    out = approx_percentiles(audit, "path", "duration_ms", [0.5, 0.95, 0.99], accuracy)
    return out.select(
        "path", F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"), "calls"
    )


def error_rate(audit: DataFrame) -> DataFrame:
    """Per path: errors (status 400 and above), total and error percentage; worst first."""
    grouped = audit.groupBy("path").agg(
        F.count_if(F.col("status_code") >= 400).cast("bigint").alias("errors"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    pct = F.round(F.col("errors").cast(EXACT) * 100 / F.col("total").cast(EXACT), 1).cast("decimal(5,1)")
    return grouped.withColumn("error_pct", pct).orderBy(
        F.col("error_pct").desc(), F.col("path").asc_nulls_first()
    )


def trace_request(audit: DataFrame, request_id: str) -> DataFrame:
    """Every audit row of one request id, repeats included."""
    cols = [f.name for f in schemas.REQUEST_LOG.fields]
    return audit.filter(F.col("request_id") == F.lit(request_id)).select(*cols)


def top_statements(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` statement shapes with the most total time, without the monitoring query."""
    kept = log.filter(~F.col("query").contains(MONITORING_MARKER))
    exec_time = F.col("exec_time").cast(EXACT)
    grouped = kept.groupBy("query").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum(exec_time).alias("_total"),
        F.avg(exec_time).alias("_mean"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    top = grouped.orderBy(F.col("_total").desc_nulls_first(), F.col("query").asc()).limit(n)
    return top.select(
        "query", "calls",
        F.round("_total", 2).cast("decimal(20,2)").alias("total_ms"),
        F.round("_mean", 2).cast("decimal(20,2)").alias("mean_ms"),
        "rows",
    )


def block_hit_ratio(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` statement shapes reading the most blocks from disk, with their cache hit percentage."""
    grouped = log.groupBy("query").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.sum("shared_blks_hit").cast("bigint").alias("shared_blks_hit"),
        F.sum("shared_blks_read").cast("bigint").alias("shared_blks_read"),
    )
    top = grouped.orderBy(F.col("shared_blks_read").desc_nulls_first(), F.col("query").asc()).limit(n)
    hit = F.col("shared_blks_hit").cast(EXACT)
    both = (F.col("shared_blks_hit") + F.col("shared_blks_read")).cast(EXACT)
    pct = F.when(both == 0, F.lit(None)).otherwise(F.round(hit * 100 / both, 1)).cast("decimal(20,1)")
    return top.select("query", "calls", "shared_blks_hit", "shared_blks_read", pct.alias("cache_hit_pct"))


# -- runs over a folder of landed inputs -------------------------------------------
def _audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_rows(read_input(spark, source_dir, "request_log"))


def run_audit_rows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append the request log to a fresh audit table and return the table."""
    warehouse = Warehouse(spark, root or run_folder(spark, "audit"))
    append_audit(warehouse, read_input(spark, source_dir, "request_log"))
    return warehouse.read_appended("audit_requests", schemas.AUDIT)


def run_request_volume(spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return request_volume(_audit(spark, source_dir), now)


def run_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return latency_percentiles(_audit(spark, source_dir))


def run_approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_latency_percentiles(_audit(spark, source_dir))


def run_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return error_rate(_audit(spark, source_dir))


def most_repeated_request(audit: DataFrame) -> str:
    """The request id with the most audit rows (ties: the smallest id)."""
    row = (audit.groupBy("request_id").count()
           .orderBy(F.col("count").desc(), F.col("request_id").asc()).first())
    return "" if row is None else row["request_id"]


def run_trace_request(spark: SparkSession, source_dir: str, request_id: str | None = None) -> DataFrame:
    """Trace one request; without an id, the most repeated one."""
    audit = _audit(spark, source_dir)
    if request_id is None:
        request_id = most_repeated_request(audit)
    return trace_request(audit, request_id)


def run_top_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_statements(read_input(spark, source_dir, "statement_log"))


def run_block_hit_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return block_hit_ratio(read_input(spark, source_dir, "statement_log"))
