"""Global 1-based positions in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the order (Spark samples the keys to
pick balanced bounds), each partition counts its rows, and a running sum over
those per-partition counts (one row per partition) gives each partition's
first position. Every row then gets ``offset + index within its partition``.
The tagged rows are saved before they are read twice: Spark samples the range
bounds anew for each read, and two reads would disagree on large tables.
The only single-task step works on one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstack.session import cut_lineage


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name``: the row's 1-based place in ``order``.

    ``order`` must end with a unique key so that places are well defined.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    shares = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    # One row per partition: the running sum is cheap even in a single task.
    shares = shares.select(
        F.col("_pid").alias("_spid"), "_first",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(shares), F.col("_pid") == F.col("_spid"))
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn(name, position).drop("_pid", "_mid", "_spid", "_first", "_offset")
