"""Scans of the landed input tables.

Each input is Parquet under a folder, one dataset per name
(``{folder}/{name}.parquet``). Reads always use the declared schema, so a
drifted file fails at read time and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstack import schemas
from panelstack.session import configure


def input_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed input table with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(folder, name))


def read_input_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan an input with the schema stored in its files (used by load guards)."""
    configure(spark)
    return spark.read.parquet(input_path(folder, name))
