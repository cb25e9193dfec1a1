"""Named progress cursors: one timestamp per consumer.

A cursor is written only after the data it covers has been written, so a
failed job leaves its cursor where it was and the next run repeats the work;
every sink is idempotent, so repeating is safe. Only an absent cursor means a
consumer has never run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.merge import upsert
from panelstack.warehouse import Warehouse

DEFAULT_START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)

# Cursor lookup; the table is substituted for {view}, the name is bound to :pipeline_name.
CURSOR_LOOKUP_SQL = "SELECT pipeline_name, last_pulled_at FROM {view} WHERE pipeline_name = :pipeline_name"


def save_cursor(cursors: DataFrame, name: str, ts: dt.datetime, now: dt.datetime) -> DataFrame:
    """The cursor table after saving ``name`` at ``ts``: inserted when absent, else replaced.

    ``ts`` may be earlier than the stored time (a rewind, which replays the
    consumer). Saving the same values twice gives the same table.
    """
    spark = cursors.sparkSession
    row = spark.createDataFrame([(name, ts, now)], schemas.CURSORS)
    return upsert(cursors.select(*schemas.CURSORS.fieldNames()), row, ["pipeline_name"])


def lookup_cursor(spark: SparkSession, cursors: DataFrame, name: str) -> DataFrame:
    """The row of cursor ``name`` as (pipeline_name, last_pulled_at); empty when absent.

    The name is passed as a bound parameter, never spliced into the query
    text, so quotes in it are harmless.
    """
    return spark.sql(CURSOR_LOOKUP_SQL, args={"pipeline_name": name}, view=cursors)


def parse_instant(text: str) -> dt.datetime:
    """ISO 8601 text to an aware UTC instant; text without an offset means UTC."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def resolve_since(
    spark: SparkSession, cursors: DataFrame, name: str, override: str | dt.datetime | None = None
) -> DataFrame:
    """One row (since, origin): the override, else the saved cursor, else the catalogue start.

    Built as a plan: a global aggregate over the cursor lookup always yields
    exactly one row, NULL when the cursor is absent.
    """
    if override is not None:
        value = parse_instant(override) if isinstance(override, str) else override
        return spark.createDataFrame([(value, "override")], "since timestamp, origin string")
    found = lookup_cursor(spark, cursors, name).agg(
        F.max("last_pulled_at").alias("c"), F.count("*").alias("n")
    )
    return found.select(
        F.when(F.col("n") > 0, F.col("c")).otherwise(F.lit(DEFAULT_START)).alias("since"),
        F.when(F.col("n") > 0, F.lit("cursor")).otherwise(F.lit("default")).alias("origin"),
    )


class CursorStore:
    """The cursors of one warehouse, starting from ``seed`` (the landed cursors).

    Every cursor has a small table of its own, so jobs may save different
    cursors at the same time. Until a cursor is saved, reads see the seed.
    """

    PREFIX = "cursor="

    def __init__(self, warehouse: Warehouse, seed: DataFrame | None = None):
        self.warehouse = warehouse
        self.seed = seed if seed is not None else warehouse.spark.createDataFrame([], schemas.CURSORS)

    def _table_name(self, name: str) -> str:
        return self.PREFIX + name.encode("utf-8").hex()

    def table(self) -> DataFrame:
        """All cursors: the saved ones, and the seed's others."""
        rows = self.seed.select(*schemas.CURSORS.fieldNames())
        for table in self.warehouse.names(self.PREFIX):
            saved = self.warehouse.read(table, schemas.CURSORS)
            if saved is not None:
                rows = upsert(rows, saved, ["pipeline_name"])
        return rows

    def get(self, name: str) -> dt.datetime | None:
        saved = self.warehouse.read(self._table_name(name), schemas.CURSORS)
        row = lookup_cursor(self.warehouse.spark, self.seed if saved is None else saved, name).first()
        return None if row is None else row["last_pulled_at"]

    def put(self, name: str, ts: dt.datetime, now: dt.datetime) -> None:
        """Save one cursor."""
        row = self.warehouse.spark.createDataFrame([(name, ts, now)], schemas.CURSORS)
        self.warehouse.replace(self._table_name(name), row.coalesce(1))

    def save(self, name: str, ts: dt.datetime, now: dt.datetime) -> DataFrame:
        """Save one cursor and return all of them."""
        self.put(name, ts, now)
        return self.table()


class PendingCursors:
    """Cursor saves of a job with several steps, held back until all steps have succeeded.

    All data is written by then, so if one save fails, the cursors saved before
    it are right and the others repeat their work.
    """

    def __init__(self, store: CursorStore):
        self.store = store
        self.saves: list[tuple[str, dt.datetime, dt.datetime]] = []

    def get(self, name: str) -> dt.datetime | None:
        return self.store.get(name)

    def save(self, name: str, ts: dt.datetime, now: dt.datetime) -> None:
        self.saves.append((name, ts, now))

    def commit(self) -> None:
        for save in self.saves:
            self.store.save(*save)
        self.saves = []


# -- runs over a folder of landed inputs -------------------------------------------
DEFAULT_NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
DEFAULT_SAVE_AT = dt.datetime(2026, 12, 30, tzinfo=dt.timezone.utc)


def run_save_checkpoint(spark: SparkSession, source_dir: str, pipeline_name: str = "load_chapters",
                        ts: dt.datetime = DEFAULT_SAVE_AT, now: dt.datetime = DEFAULT_NOW,
                        root: str | None = None) -> DataFrame:
    """Save (or rewind) one cursor in a cursor table started from the landed cursors."""
    from panelstack.session import run_folder
    from panelstack.sources.tables import read_input

    warehouse = Warehouse(spark, root or run_folder(spark, "cursors"))
    store = CursorStore(warehouse, read_input(spark, source_dir, "cursors"))
    return store.save(pipeline_name, ts, now)


def run_read_checkpoint(spark: SparkSession, source_dir: str, pipeline_name: str = "load_chapters") -> DataFrame:
    from panelstack.sources.tables import read_input

    return lookup_cursor(spark, read_input(spark, source_dir, "cursors"), pipeline_name)


def run_resolve_since(spark: SparkSession, source_dir: str, pipeline_name: str = "load_chapters",
                      override: str | None = None) -> DataFrame:
    from panelstack.sources.tables import read_input

    return resolve_since(spark, read_input(spark, source_dir, "cursors"), pipeline_name, override)
