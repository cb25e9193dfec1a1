"""Parsing raw database server log lines.

A kept line looks like
``YYYY-MM-DD HH:MM:SS UTC [pid] user=U db=D app=A client=C LEVEL:  message``;
continuation lines (starting with a tab) and lines without the user prefix
are dropped. Parsing is ``rlike`` plus ``regexp_extract``: JVM-side and
splittable, one pass over the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.sources.tables import read_input

# Layout of a kept line, whose message may hold any character; the groups are time, pid, user, db, app, client, level, message.
LINE_PATTERN = (
    r"(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) UTC \[(\d+)\] "
    r"user=(\S*) db=(\S*) app=(\S*) client=(\S*) ([A-Z]+):  (.*)$"
)
DURATION_PATTERN = r"duration: ([0-9]+(?:\.[0-9]+)?) ms"
STATEMENT_MARK = "statement: "

def _part(index: int):
    return F.regexp_extract("line", LINE_PATTERN, index)


def parse_server_log(lines: DataFrame) -> DataFrame:
    """Split log lines into time, process, user, database, application, client, level,
    duration and statement; lines of other shapes are dropped."""
    kept = lines.filter(F.col("line").rlike(LINE_PATTERN))
    message = _part(8)
    duration = F.regexp_extract(message, DURATION_PATTERN, 1)
    at = F.instr(message, STATEMENT_MARK)
    return kept.select(
        F.to_timestamp(_part(1), "yyyy-MM-dd HH:mm:ss").alias("log_time"),
        _part(2).cast("int").alias("pid"),
        _part(3).alias("db_user"),
        _part(4).alias("db_name"),
        _part(5).alias("app"),
        _part(6).alias("client"),
        _part(7).alias("level"),
        F.nullif(duration, F.lit("")).cast("double").alias("duration_ms"),
        F.when(at > 0, F.substr(message, at + F.lit(len(STATEMENT_MARK)))).alias("statement"),
    )


def slow_statements(parsed: DataFrame, min_ms: float = 1000.0) -> DataFrame:
    """Parsed entries lasting ``min_ms`` or more; entries without a duration are dropped."""
    return parsed.filter(F.col("duration_ms") >= F.lit(min_ms))


def app_statements(parsed: DataFrame, app: str = "dbt") -> DataFrame:
    """Parsed entries of one client application, matched exactly."""
    return parsed.filter(F.col("app") == F.lit(app))


def run_parse_server_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_server_log(read_input(spark, source_dir, "server_log"))


def run_slow_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return slow_statements(run_parse_server_log(spark, source_dir))


def run_app_statements(spark: SparkSession, source_dir: str, app: str = "dbt") -> DataFrame:
    return app_statements(run_parse_server_log(spark, source_dir), app)
