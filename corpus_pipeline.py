"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept. Stages are written as Parquet under the shared checkpoint
folder, so a lost executor never repeats more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm import decontaminate, jaccard, packing, quality_rules, repeated_lines
from panelstack.llm.store import keep, read_table

NEAR_SIMILARITY = (8, 10)
NEAR_SHINGLE_WORDS = 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good and not toxic are the trusted ones."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality_rules.keep_good(docs, trusted)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; a document with nothing else is dropped."""
    found = repeated_lines.delete_repeats(docs)
    found = found.where((F.col("n_deleted") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, with the smallest id, of each group of nearly equal ones."""
    groups = jaccard.group_similar(docs, NEAR_SIMILARITY, NEAR_SHINGLE_WORDS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
