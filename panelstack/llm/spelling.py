"""Groups the spelling variants of a corpus: rare words one edit away from a much more frequent one.

A word is a run of Latin letters, with A to Z as a to z. Two words are near if
they differ by exactly one inserted, deleted or replaced character. The form of
a word is its most frequent near word, if that is at least twice as frequent.

Near words are found without comparing all pairs. A word's letters, counted,
are a binary vector ("ll" sets two places), and one edit changes at most two
places. The places are dealt into groups, so all but two groups (all but one if
the lengths differ) are the same in both words. Each choice of the groups that
may differ gives a signature of the others, and words that share a signature
are verified by their edit distance. One edit also leaves the first or the last
half of a word as it was, so a signature holds one half as text and covers the
letters of the rest. That keeps the words of one signature few, also where many
words are made of the same syllables.

A null text has no words, and a text in several rows counts each time. Among
equally frequent near words the first in code-point order is taken. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import string
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstack.llm.store import keep

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 5
FEWEST = 3
#: How much more frequent than a word its form must be.
LEAD = 2


def lower_case(text: Column) -> Column:
    """The text with A to Z as a to z and everything else as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(documents: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with enough characters and occurrences."""
    runs = F.regexp_extract_all(lower_case(F.col("text")), F.lit(LETTERS), F.lit(0))
    words = documents.select(F.explode(F.filter(runs, lambda run: F.length(run) >= shortest)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


@functools.cache
def _place(letter: str, copy: int) -> int:
    return zlib.crc32(f"{letter}{copy}".encode()) >> 8


def letter_groups(letters: str, groups: int) -> list[str]:
    """The places that the counted letters set, dealt into groups; equal groups are equal texts."""
    found = [""] * groups
    for letter, copies in itertools.groupby(sorted(letters)):
        for copy, _ in enumerate(copies):
            found[_place(letter, copy) % groups] += letter
    return found


def signatures(word: str) -> Iterator[str]:
    """Texts of which two words within one edit share at least one."""
    size = len(word)
    # The shorter word's length, the number of groups, and how many of them one edit can change.
    for shorter, groups, changed in ((size, 4, 2), (size, 3, 1), (size - 1, 3, 1)):
        half = shorter // 2
        for side, fixed, rest in (("first", word[:half], word[half:]), ("last", word[size - half :], word[: size - half])):
            dealt = letter_groups(rest, groups)
            for same in itertools.combinations(range(groups), groups - changed):
                yield f"{shorter} {changed} {side} {fixed} {same} {[dealt[group] for group in same]}"


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, both ways: ``word``, ``n``, ``near`` and ``near_n``."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([list(signatures(word)) for word in batch.column("word").to_pylist()], pa.list_(pa.string()))
            yield pa.record_batch([batch.column("word"), batch.column("n"), signed], names=["word", "n", "signatures"])

    signed = words.select("word", "n").mapInArrow(sign, "word string, n long, signatures array<string>")
    signed = signed.select("word", "n", F.explode("signatures").alias("signature"))
    # Stored, since both sides of the join read it.
    signed = keep(signed.select("word", "n", F.xxhash64("signature").alias("signature")), "signatures")
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    found = signed.join(other, "signature").where("word < near AND levenshtein(word, near, 1) = 1")
    pairs = keep(found.select("word", "n", "near", "near_n").distinct(), "near_words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def find_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that forms lead to from each word that has a ``form``.

    Each round doubles the steps taken. As a form is far more frequent than its
    word, chains are short and never lead back.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = keep(roots.join(further, "root", "left").select("word", "root", "next"), "roots")
        if stepped.where("next IS NOT NULL").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(documents: DataFrame, lead: int = LEAD) -> DataFrame:
    """Every counted word with its ``form`` (null if it has none), its ``root``, and how many near words it has."""
    words = keep(count_words(documents), "words")
    # The smallest of these pairs is the most frequent word, and the first of equally frequent ones.
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("first"))
    leads = -F.col("first.rank") >= lead * F.col("n")
    near = keep(
        near.select("word", "n_near", F.when(leads, F.col("first.form")).alias("form"), F.when(leads, -F.col("first.rank")).alias("form_n")),
        "forms",
    )
    roots = find_roots(near.where("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
