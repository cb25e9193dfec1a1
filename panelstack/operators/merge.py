"""Keyed merges of a batch into a table, schema guards and schema upgrades.

The merges are pure DataFrame functions; the caller writes the result as a
new table version (see :mod:`panelstack.warehouse`). Each is idempotent:
merging the same batch again gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from panelstack.operators.dedup import keep_last


class SchemaDriftError(ValueError):
    """A batch's columns or types differ from the table it would merge into."""


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace existing ones with the batch's row; delete nothing.

    One shuffle: the target is anti-joined with the batch's keys.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)


def upsert_newest(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert where the row with the greatest ``order`` wins, whichever side holds it.

    An older pull arriving late never overwrites a newer one, so batches may be
    applied in any order and replayed any number of times.
    """
    combined = target.unionByName(batch.select(*target.columns))
    return keep_last(combined, keys, order)


def upsert_keep(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only: Mapping[str, Column],
) -> DataFrame:
    """Upsert where ``insert_only`` columns are set on insert and kept on update.

    Every other column supplied by the batch overwrites, NULL included, so a
    withdrawn value is cleared rather than kept.
    """
    keys = list(keys)
    present = "_batch_row"
    left = target.alias("t")
    right = batch.withColumn(present, F.lit(True)).alias("b")
    joined = left.join(right, keys, "full_outer")
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in insert_only:
            out.append(
                F.when(F.col(f"b.{present}").isNull(), F.col(f"t.{name}"))
                .otherwise(F.coalesce(F.col(f"t.{name}"), insert_only[name]))
                .alias(name)
            )
        else:
            out.append(
                F.when(F.col(f"b.{present}"), F.col(f"b.{name}")).otherwise(F.col(f"t.{name}")).alias(name)
            )
    return joined.select(*out)


def _strip(dt: DataType) -> str:
    """Type text without nullability, so only names and types are compared."""
    return dt.simpleString()


def schema_differences(expected: StructType, actual: StructType) -> list[str]:
    """Human-readable differences in column names, order and types."""
    problems = []
    exp = [(f.name, _strip(f.dataType)) for f in expected.fields]
    act = [(f.name, _strip(f.dataType)) for f in actual.fields]
    exp_names = [n for n, _ in exp]
    act_names = [n for n, _ in act]
    for name in exp_names:
        if name not in act_names:
            problems.append(f"missing column {name}")
    for name in act_names:
        if name not in exp_names:
            problems.append(f"unexpected column {name}")
    exp_types = dict(exp)
    for name, kind in act:
        if name in exp_types and exp_types[name] != kind:
            problems.append(f"column {name} is {kind}, expected {exp_types[name]}")
    if not problems and exp_names != act_names:
        problems.append("column order changed")
    return problems


def changed_columns(expected: StructType, actual: StructType) -> list[str]:
    """Names of the columns that only one side has or whose types differ, sorted; order and nullability don't count."""
    sides = [{(f.name, _strip(f.dataType)) for f in schema.fields} for schema in (expected, actual)]
    return sorted({name for name, _ in sides[0] ^ sides[1]})


def assert_same_schema(target: StructType, batch: StructType) -> None:
    """Refuse a merge when the batch's columns or types changed (nullability is ignored)."""
    problems = schema_differences(target, batch)
    if problems:
        raise SchemaDriftError("; ".join(problems))


def conform(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Column] | None = None,
    comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bring rows written under an older table version to ``schema``.

    Columns added since are filled from ``defaults`` or left NULL; existing
    columns are cast to their current type; columns gain descriptions from
    ``comments`` as column metadata.
    """
    defaults = dict(defaults or {})
    comments = dict(comments or {})
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
            if field.name in defaults:
                value = F.coalesce(value, defaults[field.name])
        elif field.name in defaults:
            value = defaults[field.name]
        else:
            value = F.lit(None)
        value = value.cast(field.dataType)
        if field.name in comments:
            value = value.alias(field.name, metadata={"comment": comments[field.name]})
        else:
            value = value.alias(field.name)
        cols.append(value)
    return df.select(*cols)
