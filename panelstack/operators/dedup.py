"""Keeping the latest row per key.

``keep_last`` is an aggregation, not a window: ``max_by`` over a struct of the
ordering columns is combined on the map side before the shuffle, so a key
holding a large share of all rows (one very long-running title, a page landed
many times) is reduced to one row per input partition before it moves. A
``row_number`` window would first pull every row of that key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows tied on the whole order tuple must be copies of each other (a page
    landed twice, a response stored twice); any one of them is returned.
    """
    keys = list(keys)
    order = list(order)
    packed = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )

