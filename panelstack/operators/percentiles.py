"""Exact interpolated percentiles per group, without gathering a group in one task.

The exact percentile at fraction ``q`` of ``n`` sorted values is the linear
interpolation between the values at ranks ``floor(q*(n-1))`` and
``ceil(q*(n-1))``. Spark's ``percentile`` aggregate keeps every distinct value
of a group in one buffer, so one very busy group would have to fit in one
task's memory. Here equal values of a group are counted first, and the counted
values are range-partitioned by ``(group, value)``, which spreads a hot group
over many partitions; each partition counts its share of every group, a small
window over those counts gives each share's starting rank, and only the values
at the wanted ranks are kept. No task ever holds more than its own partition.

Arithmetic is decimal, so the interpolation and the half-away-from-zero
rounding are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstack.session import cut_lineage

VALUE_TYPE = "decimal(38,10)"


def _name(q: float) -> str:
    return f"{int(round(q * 100)):02d}"


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    fractions: Sequence[float],
    scale: int = 1,
    result_type: str = "decimal(20,1)",
) -> DataFrame:
    """Per ``group`` (NULL is a group of its own): ``p{q}`` for each fraction and ``calls``.

    ``calls`` counts all rows of the group, NULL values included; a group with
    no non-NULL value gets NULL percentiles.
    """
    calls = df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias("calls"))

    values = df.select(F.col(group).alias("_g"), F.col(value).cast(VALUE_TYPE).alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    counted = values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ordered = counted.repartitionByRange(F.col("_g").asc_nulls_first(), F.col("_v").asc())
    # Saved once: range bounds are sampled anew for each read, and the two reads below must agree.
    tagged = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()))
    shares = tagged.groupBy("_pid", "_g").agg(F.sum("_c").alias("_cnt"))
    by_group = Window.partitionBy("_g")
    shares = shares.select(
        F.col("_pid").alias("_spid"), F.col("_g").alias("_sg"),
        (F.coalesce(F.sum("_cnt").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0))).alias("_offset"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    joined = tagged.join(shares, (F.col("_pid") == F.col("_spid")) & F.col("_g").eqNullSafe(F.col("_sg")))
    upto = F.sum("_c").over(Window.partitionBy("_pid", "_g").orderBy("_v"))
    ranked = joined.withColumn("_end", F.col("_offset") + upto).select(
        "_g", "_v", "_n", (F.col("_end") - F.col("_c")).alias("_start"), "_end"
    )

    def holds(rank):
        return (rank >= F.col("_start")) & (rank < F.col("_end"))

    wanted = []
    for q in fractions:
        pos = F.lit(q).cast("decimal(10,4)") * (F.col("_n") - 1)
        wanted.append((q, F.floor(pos), F.ceil(pos), pos - F.floor(pos)))
    keep = None
    for _, lo, hi, _ in wanted:
        cond = holds(lo) | holds(hi)
        keep = cond if keep is None else keep | cond
    picked = ranked.filter(keep)
    aggs = []
    for q, lo, hi, frac in wanted:
        v_lo = F.max(F.when(holds(lo), F.col("_v")))
        v_hi = F.max(F.when(holds(hi), F.col("_v")))
        f = F.max(frac)
        aggs.append(F.round(v_lo + (v_hi - v_lo) * f, scale).cast(result_type).alias(f"p{_name(q)}"))
    points = picked.groupBy("_g").agg(*aggs)
    out = calls.join(points, calls[group].eqNullSafe(points["_g"]), "left")
    return out.select(group, *[f"p{_name(q)}" for q in fractions], "calls")


def approx_percentiles(
    df: DataFrame, group: str, value: str, fractions: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per group: approximate percentiles (values of the group, rank error about 1/accuracy) and exact calls.

    Uses Spark's bounded-memory quantile sketch, merged map-side, so it suits
    logs too large for the exact form.
    """
    approx = F.percentile_approx(F.col(value), list(fractions), accuracy)
    grouped = df.groupBy(group).agg(approx.alias("_p"), F.count(F.lit(1)).cast("bigint").alias("calls"))
    cols = [F.col("_p")[i].cast("double").alias(f"p{_name(q)}") for i, q in enumerate(fractions)]
    return grouped.select(group, *cols, "calls")
