"""Keeps the documents whose words resemble trusted text.

Simple counts reject texts that are too short or repeat themselves. The verdict
on the others is a likelihood ratio: n-grams of one word are hashed into
buckets, bucket shares are counted once over trusted documents and once over
the whole corpus, and a document's score is the mean, over its n-grams, of the
logarithm of trusted share over corpus share. The mean makes long and
short documents comparable. A document is kept if its score reaches a fixed
threshold, so equal texts always get equal verdicts.

The bucket table has a fixed size and is the only thing gathered. A null text
has no words and is rejected for its length. Without trusted documents all
ratios are equal and nothing is rejected by them. Repeated rows count each for
itself. An empty table gives an empty result. All of this is DataFrame work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm.expressions import bind
from panelstack.llm.store import read_table

BUCKETS = 1 << 18
#: How much of the corpus shares is mixed into the trusted shares, so that no word decides alone.
MIXED_IN = 0.5
LOWEST_SCORE = -0.5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"


class Rules(NamedTuple):
    """``trusted_documents`` bounds how many trusted documents are counted; corpus shares always come from all documents."""

    buckets: int = BUCKETS
    lowest_score: float = LOWEST_SCORE
    trusted_documents: int = 50_000


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def joined_hashes(hashes: Column, reach: int) -> Column:
    """Hashes of runs twice as long, from hashes of runs of ``reach`` words."""

    def join(runs: Column) -> Column:
        count = F.greatest(F.size(runs) - reach, F.lit(0))
        return F.zip_with(F.slice(runs, 1, count), F.slice(runs, reach + 1, count), lambda a, b: F.xxhash64(a, b))

    return bind(hashes, join)


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of eight words that the text has twice or more, from the hashes of all words."""

    def count(placed: Column) -> Column:
        repeated = F.filter(
            placed, lambda x, i: (F.get(placed, i - 1)["hash"] == x["hash"]) | (F.get(placed, i + 1)["hash"] == x["hash"])
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            starts, first,
            lambda done, at: F.struct(
                (done["words"] + at + 8 - F.greatest(done["end"], at)).alias("words"), (at + 8).alias("end")
            ),
            lambda done: done["words"],
        )

    def in_eights(fours: Column) -> Column:
        placed = F.transform(joined_hashes(fours, 4), lambda hash, i: F.struct(hash.alias("hash"), i.alias("at")))
        # Most texts repeat no run of four words, and then none of eight.
        return F.when(F.size(F.array_distinct(fours)) == F.size(fours), 0).otherwise(bind(F.sort_array(placed), count))

    return bind(joined_hashes(joined_hashes(words, 1), 2), in_eights)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(F.transform(lines, lambda line: F.xxhash64(line)), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def bucket_ratios(documents: DataFrame, trusted: DataFrame, buckets: int, most_trusted: int) -> DataFrame:
    """One row with the array ``ratios``: the log ratio of trusted share to corpus share of every bucket.

    ``trusted`` has the ``doc_id`` of each trusted document. At most
    ``most_trusted`` of them, chosen by the hash of their id, are used, so
    their ids fit into every task and no text is shuffled.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    words = texts.select("trusted", F.explode(F.split("text", SPACE)).alias("word")).where("word <> ''")
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.count("trusted").alias("trusted"), F.count("*").alias("all")
    )
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0)
    rows = F.sort_array(F.collect_list(F.struct("bucket", "trusted", "all")))
    table = filled.agg(rows.alias("rows"), F.sum("trusted").alias("trusted"), F.sum("all").alias("all"))

    def ratio(x: Column) -> Column:
        relative = (x["trusted"] / F.col("trusted")) / (x["all"] / F.col("all"))
        return F.when((x["all"] > 0) & (F.col("trusted") > 0), F.log((relative + MIXED_IN) / (1 + MIXED_IN))).otherwise(0.0)

    return table.select(F.transform("rows", ratio).alias("ratios"))


def judge(documents: DataFrame, trusted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents with a ``verdict`` (in place of a column of that name): counts, ``base_failed``, ``score`` and ``kept``."""
    documents = documents.drop("verdict")
    ratios = bucket_ratios(documents, trusted, rules.buckets, rules.trusted_documents).scalar()
    text = F.coalesce("text", F.lit(""))

    def measure(words: Column) -> Column:
        total = F.aggregate(
            words, F.lit(0.0), lambda sum, word: sum + F.get("_ratios", F.pmod(word, F.lit(rules.buckets)).cast("int"))
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.greatest(F.size(words), F.lit(1))).alias("score"),
        )

    counts = documents.withColumn("_ratios", ratios).select(
        *[F.col(name) for name in documents.columns],
        F.struct(
            bind(word_hashes(F.col("text")), measure).alias("words"),
            F.length(F.array_join(F.split(text, SPACE), "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        ).alias("_c"),
    )
    failed = (F.col("_c.words.n_words") < MIN_WORDS) | (
        F.col("_c.words.n_repeat_words") * 100 > F.col("_c.words.n_words") * MAX_REPEATED_PERCENT
    )
    verdict = F.struct(
        "_c.words.n_words", "_c.word_chars", "_c.n_symbols", "_c.n_dup_lines", "_c.words.n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("_c.words.score") >= rules.lowest_score)).alias("kept"), "_c.words.score",
    )
    return counts.select(*documents.columns, verdict.alias("verdict"))


def keep_good(documents: DataFrame, trusted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that the rules keep."""
    judged = judge(documents, trusted, rules)
    # A plain filter would be pushed below the verdict and compute it twice.
    kept = F.explode(F.filter(F.array("verdict"), lambda verdict: verdict["kept"]))
    return judged.select(*documents.drop("verdict").columns, kept.alias("_kept")).drop("_kept")


def run_judge(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all documents of the folder; those labelled good and not toxic are the trusted ones."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return judge(read_table(spark, folder, "documents").select("doc_id", "text"), trusted).select("doc_id", "verdict.*")
