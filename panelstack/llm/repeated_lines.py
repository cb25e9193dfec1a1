"""Deletes passages of whole lines that stand earlier in the corpus.

A document is a sequence of lines, and a line is named by its words, so white
space doesn't matter and lines without words are passed over. A run of lines
with at least ``MIN_WORDS`` words that occurs again is a repeated passage. The
first copy (smallest document id, then place) stays; the lines of later copies go.

The repeats are found with a suffix array built by prefix doubling. A suffix
is ranked by its first line, then its first 2, 4, 8 ... lines: each round
joins every suffix with the rank of the suffix that begins where its known
prefix ends, and orders suffixes of one rank by it. A suffix whose prefix
occurs only once is settled and drops out. Suffixes that share a prefix of n
lines form an interval of the array with that common prefix length; its
smallest place is the copy that stays.

Every repeated passage is covered by its shortest stretches with
``MIN_WORDS`` words, one from each first line and one to each last line. No
stretch has more lines than ``MIN_WORDS``, which bounds the number of rounds
however long the repeated passages are.

Documents without an id and null texts are left as they are. Rows with equal
id and text count as one document and are treated alike. An empty table gives
an empty result. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.llm.store import keep, read_table
from panelstack.llm.words import EXACT_CODES, hash_words, mix, split_words, text_slices

MIN_WORDS = 50
PLACE = ["doc_id", "text_id", "at"]


def shortest_stretches(words: np.ndarray, owner: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of the shortest stretches with ``min_words`` words from or to any line.

    Line ``i`` has ``words[i]`` words and belongs to document ``owner[i]``,
    whose lines are ``bounds[owner[i]]`` to ``bounds[owner[i] + 1]``. The
    result is sorted.
    """
    upto = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(len(words))
    ends = np.searchsorted(upto, upto[:-1] + min_words)
    starts = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
    from_line, to_line = ends <= bounds[owner + 1], starts >= bounds[owner]
    firsts = np.concatenate([places[from_line], starts[to_line]])
    lengths = np.concatenate([ends[from_line], places[to_line] + 1]) - firsts
    # Every line has a word, so no stretch has more than ``min_words`` lines.
    return np.divmod(np.unique(firsts * (min_words + 1) + lengths), min_words + 1)


def list_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line with words.

    ``at`` counts the document's lines with words, ``number`` all its lines.
    ``lengths`` are the stretches that begin at the line.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part.column("text"))
                breaks = np.flatnonzero(words.data == 10)
                # The line number of each word within its document.
                number = np.searchsorted(breaks, words.starts)
                row = np.repeat(np.arange(part.num_rows), np.diff(words.rows))
                number -= np.searchsorted(breaks, words.row_bytes[row])
                first = np.flatnonzero(np.diff(number, prepend=-1).astype(bool) | np.diff(row, prepend=-1).astype(bool))
                if not len(first):
                    continue
                counts = np.diff(first, append=len(row))
                nth = np.arange(len(row)) - np.repeat(first, counts)
                named = mix(hash_words(words, EXACT_CODES) + mix(nth.astype(np.uint64)))
                lines = np.add.reduceat(named, first).view(np.int64)
                owner = row[first]
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
                starts, lengths = shortest_stretches(counts, owner, bounds, min_words)
                offsets = np.searchsorted(starts, np.arange(len(first) + 1)).astype(np.int32)
                owners = pa.array(owner)
                columns = [
                    part.column("doc_id").take(owners), part.column("text_id").take(owners),
                    pa.array((np.arange(len(first)) - bounds[owner]).astype(np.int32)), pa.array(number[first].astype(np.int32)),
                    pa.array(lines), pa.ListArray.from_arrays(offsets, pa.array(lengths.astype(np.int32))),
                ]
                yield pa.record_batch(columns, names=[*PLACE, "number", "line", "lengths"])

    schema = "doc_id long, text_id long, at int, number int, line long, lengths array<int>"
    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    return named.mapInArrow(describe, schema)


def first_ranks(lines: DataFrame) -> DataFrame:
    """Ranks of all suffixes by their first line, without those whose first line occurs once."""
    repeated = lines.groupBy("line").agg(F.count("*").alias("copies")).where("copies > 1").select("line")
    rank = F.struct("line", F.lit(0).cast("long").alias("before")).alias("rank")
    # A document that the table holds twice counts once.
    return lines.join(repeated, "line").dropDuplicates(PLACE).select(*PLACE, "number", "lengths", rank)


def double(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks by the first ``2 * reach`` lines from ranks by the first ``reach`` lines.

    A rank holds the first line and how many repeated suffixes with that line
    come before. Suffixes are counted per pair of ranks first, so a very common
    line brings one row per pair to the window, not one per suffix.
    """
    ahead = Window.partitionBy("doc_id", "text_id").orderBy("at").rangeBetween(reach, reach)
    pairs = ranks.select(*PLACE, "lengths", "rank", F.first("rank").over(ahead).alias("next")).where("next is not null")
    sizes = pairs.groupBy("rank", "next").agg(F.count("*").alias("copies")).where("copies > 1")
    before = F.sum("copies").over(
        Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    )
    moved = F.struct("rank.line", (F.col("rank.before") + F.coalesce(before, F.lit(0))).alias("before"))
    return pairs.join(sizes.select("rank", "next", moved.alias("moved")), ["rank", "next"]).select(
        *PLACE, "lengths", F.col("moved").alias("rank")
    )


def later_copies(ranks: DataFrame, reach: int) -> DataFrame:
    """The stretches of ``reach`` to ``2 * reach - 1`` lines that have an earlier copy.

    Two stretches of one length are equal if their first and their last
    ``reach`` lines have the same ranks.
    """
    found = ranks.select(*PLACE, "rank", F.explode("lengths").alias("length"))
    found = found.where(F.col("length").between(reach, 2 * reach - 1)).withColumn("tail", F.col("at") + F.col("length") - reach)
    tail = ranks.select("doc_id", "text_id", F.col("at").alias("tail"), F.col("rank").alias("last"))
    found = found.join(tail, ["doc_id", "text_id", "tail"]).withColumn("place", F.struct(*PLACE))
    interval = ["length", "rank", "last"]
    firsts = found.groupBy(*interval).agg(F.min("place").alias("first"), F.max("place").alias("final"))
    firsts = firsts.where("first < final").select(*interval, "first")
    return found.join(firsts, interval).where("place > first").select(*PLACE, "length")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_id`` and ``numbers``: the numbers of the lines that are later copies."""
    first = keep(first_ranks(keep(list_lines(documents, min_words), "lines")), "ranks")
    longest = first.agg(F.max(F.array_max("lengths"))).first()[0] or 0
    ranks, reach, copies = first, 1, None
    while reach <= longest:
        found = later_copies(ranks, reach)
        copies = found if copies is None else copies.union(found)
        reach *= 2
        if reach <= longest:
            ranks = keep(double(ranks, reach // 2), "ranks")
    if copies is None:
        return first.select("doc_id", "text_id", F.array("number").alias("numbers")).limit(0)
    covered = copies.withColumn("at", F.explode(F.expr("sequence(at, at + length - 1)"))).select(*PLACE).distinct()
    numbers = first.select(*PLACE, "number").join(covered, PLACE)
    return numbers.groupBy("doc_id", "text_id").agg(F.collect_set("number").alias("numbers"))


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    # The lines are bound once, not split again for every line.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def delete_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of passages, and ``n_deleted``, the number of lines deleted."""
    numbers = repeated_lines(documents, min_words).withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"})
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_id"))
    joined = documents.join(numbers.withColumnRenamed("numbers", "_numbers"), same, "left")
    text = F.when(F.col("_numbers").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_numbers")))
    columns = [text.alias(name) if name == "text" else F.col(name) for name in documents.columns if name != "n_deleted"]
    return joined.select(*columns, F.coalesce(F.size("_numbers"), F.lit(0)).cast("long").alias("n_deleted"))


def run_delete_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder without later copies of passages of 50 words or more."""
    return delete_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
