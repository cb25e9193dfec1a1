"""Compare a Spark result with the result of a SQL statement run in DuckDB.

Both sides are reduced to canonical Python values (timestamps as UTC text,
decimals as normalised text, floats to 9 significant digits, JSON text parsed
so key order and spacing do not matter) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "title_pages", "chapter_pulls", "stat_responses", "follow_pages", "rating_responses",
    "request_log", "statement_log", "server_log", "cursors",
]


def _canon(value, json_text: bool = False):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (dt.datetime,)):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        if json_text:
            try:
                return json.dumps(json.loads(value), sort_keys=True)
            except ValueError:
                return value
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    return str(value)


def spark_rows(df: DataFrame, json_columns=()) -> Counter:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = df.select(*cols).collect()
    return Counter(
        tuple(_canon(r[i], df.columns[i] in json_columns) for i in range(len(df.columns))) for r in rows
    )


def duckdb_rows(folder: str, sql: str, json_columns=()) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return names, Counter(
        tuple(_canon(v, names[i] in json_columns) for i, v in enumerate(r)) for r in rows
    )


def differences(df: DataFrame, folder: str, sql: str, json_columns=()) -> str:
    """'' when equal; otherwise a short description of the difference."""
    names, expected = duckdb_rows(folder, sql, json_columns)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: {names} vs {df.columns}"
    got = spark_rows(df, json_columns)
    if got == expected:
        return ""
    missing = list((expected - got).elements())[:3]
    extra = list((got - expected).elements())[:3]
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(expected.values())}; "
            f"only in sql {missing}; only in spark {extra}")
