"""Small helpers for nested Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def hex_digest(text: Column) -> Column:
    """The SHA-256 of a text as lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)
