"""Reading the text tables, and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstack.session import run_folder
from panelstack.sources.tables import read_input_raw


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, with the schema stored in its files."""
    return read_input_raw(spark, folder, name)


#: With this setting Spark removes an execution's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives the loss of any executor and
    never computes ``df`` twice. So its shuffle files can go once it is written,
    and an operator of many steps needs disk for one step at a time.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
