"""Declared data-quality checks, load guards and integrity reports.

Checks of one table run as one aggregation (all not-null and accepted-values
counts together) plus one grouped count per unique key, and the results are
unpivoted into one row per check. A failing ``warn`` check never fails the
run; :func:`enforce` raises when an ``error`` check fails.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstack import schemas
from panelstack.operators.merge import changed_columns, conform
from panelstack.plans import derived, raw, staging
from panelstack.plans.core import build_core_manga
from panelstack.plans.follows import follows_from
from panelstack.session import cut_lineage
from panelstack.sources.tables import read_input, read_input_raw

REPORT_COLUMNS = ["table_name", "column_name", "rule", "severity", "failures", "status"]


class QualityError(RuntimeError):
    """An error-severity check failed."""


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    severity: str = "error"
    values: tuple[str, ...] = ()


def nn(column: str, severity: str = "error") -> Rule:
    return Rule(column, "not_null", severity)


def uq(column: str) -> Rule:
    return Rule(column, "unique")


def accepted(column: str, values: list[str], severity: str = "error") -> Rule:
    return Rule(column, "accepted_values", severity, tuple(values))


# Declared checks per table. Accepted values: the one catalogue source, the
# publication statuses and the content ratings.
SOURCES = [staging.DEFAULT_SOURCE]
STATUSES = ["ongoing", "completed", "hiatus", "cancelled"]
CONTENT_RATINGS = ["safe", "suggestive", "erotica", "pornographic"]

RULES: dict[str, list[Rule]] = {
    "manga_responses": [nn("manga_id"), nn("payload"), nn("pulled_at"), uq("manga_id")],
    "chapter_responses": [
        nn("chapter_id"), nn("manga_id", "warn"), nn("payload"), nn("pulled_at"), uq("chapter_id"),
    ],
    "manga_statistics": [nn("manga_id"), nn("payload"), nn("pulled_at"), uq("manga_id")],
    "user_follows": [nn("manga_id"), uq("manga_id")],
    "stg_manga": [
        nn("manga_id"), nn("source"), nn("title", "warn"), nn("original_language", "warn"),
        nn("cover_url", "warn"), uq("manga_id"),
        accepted("source", SOURCES), accepted("status", STATUSES, "warn"),
        accepted("content_rating", CONTENT_RATINGS, "warn"),
    ],
    "stg_chapters": [
        nn("chapter_id"), nn("manga_id", "warn"), nn("language"), nn("published_at", "warn"),
        nn("is_unavailable"), nn("ingested_at"), uq("chapter_id"),
    ],
    "stg_manga_statistics": [nn("manga_id"), nn("pulled_at"), uq("manga_id")],
    "manga": [nn("manga_id"), nn("title", "warn"), nn("is_followed"), uq("manga_id")],
}


def check_table(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: (table_name, column_name, rule, severity, failures)."""
    metrics = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        if r.rule == "not_null":
            metrics.append(F.count_if(c.isNull()).alias(f"m{i}"))
        elif r.rule == "accepted_values":
            outside = F.when(c.isNotNull() & ~c.isin(*r.values), c)
            metrics.append(F.count_distinct(outside).alias(f"m{i}"))
    parts = []
    if metrics:
        row = df.agg(*metrics)
        entries = [
            F.struct(
                F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                F.lit(r.severity).alias("severity"), F.col(f"m{i}").cast("bigint").alias("failures"),
            )
            for i, r in enumerate(rules) if r.rule != "unique"
        ]
        parts.append(row.select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    for r in rules:
        if r.rule == "unique":
            dupes = (
                df.filter(F.col(r.column).isNotNull()).groupBy(r.column).count()
                .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("failures"))
            )
            parts.append(dupes.select(
                F.lit(r.column).alias("column_name"), F.lit("unique").alias("rule"),
                F.lit(r.severity).alias("severity"), "failures",
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table).alias("table_name"), "*")


def with_status(checks: DataFrame) -> DataFrame:
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return checks.withColumn("status", status).select(*REPORT_COLUMNS)


def run_checks(tables: dict[str, DataFrame], rules: dict[str, list[Rule]] = RULES) -> DataFrame:
    """The quality report over ``tables`` (named as in ``rules``)."""
    out = None
    for name, table_rules in rules.items():
        if name not in tables:
            continue
        part = check_table(tables[name], name, table_rules)
        out = part if out is None else out.unionByName(part)
    return with_status(out)


def enforce(report: DataFrame) -> DataFrame:
    """Raise when any error-severity check failed; warnings pass."""
    failed = report.filter(F.col("status") == "fail").select("table_name", "column_name", "rule").collect()
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}" for r in failed)
        raise QualityError(f"{len(failed)} error checks failed: {names}")
    return report


def quality_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw, staged and reporting tables the declared checks run on.

    The follows, staged title and statistics tables feed both their own
    checks and the reporting table, so they are computed once and their
    lineage cut with a checkpoint.
    """
    titles = derived.raw_titles(spark, source_dir).select("manga_id", "pulled_at", "payload")
    chapters = derived.raw_chapters(spark, source_dir)
    raw_stats = raw.latest_statistics(read_input(spark, source_dir, "stat_responses"))
    follows = follows_from(spark, source_dir)
    stg_manga = derived.staged_manga(spark, source_dir)
    stg_chapters = derived.staged_chapters(spark, source_dir)
    stg_stats = derived.staged_statistics(spark, source_dir)
    follows, stg_manga, stg_stats = cut_lineage(follows), cut_lineage(stg_manga), cut_lineage(stg_stats)
    return {
        "manga_responses": titles,
        "chapter_responses": chapters,
        "manga_statistics": raw_stats,
        "user_follows": follows,
        "stg_manga": stg_manga,
        "stg_chapters": stg_chapters,
        "stg_manga_statistics": stg_stats,
        "manga": build_core_manga(stg_manga, stg_stats, follows),
    }


def run_quality_report(spark: SparkSession, source_dir: str, enforced: bool = False) -> DataFrame:
    """The quality report; ``enforced`` makes a failed error check stop the run."""
    report = run_checks(quality_tables(spark, source_dir))
    return enforce(cut_lineage(report)) if enforced else report


# -- integrity reports ------------------------------------------------------------------
def duplicate_keys(pulls: DataFrame) -> DataFrame:
    """Chapter ids landed more than once: rows, distinct payloads, first and last pull.

    Payloads are compared by their SHA-256 digest, so the distinct count moves
    64 characters per row instead of whole payloads.
    """
    grouped = pulls.groupBy("chapter_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.sha2("payload", 256)).cast("bigint").alias("versions"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )
    return grouped.filter(F.col("rows") > 1)


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(read_input(spark, source_dir, "chapter_pulls"))


def orphan_chapters(staged_chapters: DataFrame, staged_titles: DataFrame) -> DataFrame:
    """Staged chapters without a parent id, or whose parent is not a staged title."""
    known = staged_titles.select(F.col("manga_id").alias("_known")).distinct()
    joined = staged_chapters.select("chapter_id", "manga_id").join(
        known, F.col("manga_id") == F.col("_known"), "left_anti"
    )
    reason = F.when(F.col("manga_id").isNull(), F.lit("no_parent")).otherwise(F.lit("parent_not_loaded"))
    return joined.select("chapter_id", "manga_id", reason.alias("reason"))


def run_orphan_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_chapters(derived.chapter_fields(spark, source_dir, ["manga_id"]), derived.title_fields(spark, source_dir, []))


# Columns each raw load needs, in the order they are reported, and whether it needs a row.
REQUIRED_INPUTS = [
    ("title_pages", ["body", "pulled_at"], False),
    ("chapter_pulls", ["chapter_id", "manga_id", "pulled_at", "payload"], False),
    ("follow_pages", ["body"], True),
]


class LoadGuardError(RuntimeError):
    """A landed input lacks required columns or rows; the load stops before writing."""


def require_columns(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per given input: (table_name, missing, row_count, ok)."""
    out = None
    for name, columns, needs_rows in REQUIRED_INPUTS:
        if name not in inputs:
            continue
        df = inputs[name]
        missing = [c for c in columns if c not in df.columns]
        counted = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        ok = F.lit(not missing)
        if needs_rows:
            ok = ok & (F.col("row_count") > 0)
        part = counted.select(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing"),
            "row_count",
            ok.alias("ok"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def guard(report: DataFrame) -> None:
    """Stop a load before any write when an input is not fit to load."""
    bad = report.filter(~F.col("ok")).collect()
    if bad:
        raise LoadGuardError("; ".join(f"{r['table_name']}: missing {list(r['missing'])}, rows {r['row_count']}"
                                       for r in bad))


def run_require_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_columns({name: read_input_raw(spark, source_dir, name) for name, _, _ in REQUIRED_INPUTS})


def schema_drift(batches: dict[str, DataFrame], expected: dict[str, StructType]) -> DataFrame:
    """Per batch: its rows, the columns that differ from the table it would be merged into, and whether a merge may go ahead."""
    out = None
    for name, batch in batches.items():
        changed = changed_columns(expected[name], batch.schema)
        part = batch.agg(F.count(F.lit(1)).cast("bigint").alias("batch_rows")).select(
            F.lit(name).alias("table_name"), "batch_rows",
            F.array(*[F.lit(column) for column in changed]).cast("array<string>").alias("differences"),
            F.lit(not changed).alias("ok"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def run_schema_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare fresh chapters with the table an older release left, and fresh titles with today's title table."""
    batches = {
        "stage_chapters": derived.chapter_fields(spark, source_dir, schemas.STAGED_CHAPTERS.fieldNames()[1:]),
        "stage_manga": derived.staged_manga(spark, source_dir),
    }
    stored = read_input_raw(spark, source_dir, "stored_chapters").schema
    return schema_drift(batches, {"stage_chapters": stored, "stage_manga": schemas.STAGED_MANGA})


# Descriptions attached to the follows table's columns when older rows are upgraded.
FOLLOW_COMMENTS = {
    "manga_id": "Title id in the catalogue",
    "title": "Display title of the followed title",
    "followed_at": "When the title was first seen followed",
    "rating": "Personal rating from 1 to 10; NULL when unrated",
    "rated_at": "When the personal rating was given",
}


def run_conform_schema(spark: SparkSession, source_dir: str,
                       now: dt.datetime = derived.DEFAULT_NOW) -> DataFrame:
    """The follows stored before ratings existed, upgraded to the current schema.

    A missing ``followed_at`` becomes the upgrade time; ratings are NULL.
    """
    older = read_input_raw(spark, source_dir, "stored_follows")
    return conform(older, schemas.FOLLOWS, {"followed_at": F.lit(now).cast("timestamp")}, FOLLOW_COMMENTS)
