"""Aligns the tokens of two vocabularies over a corpus and counts which ids go together.

A text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B).
Both are laid over the bytes of the text: where a token of A and one of B end at
the same byte, a group ends, and tokens whose bytes overlap are linked. How many
documents hold a pair of ids linked tells which id of B stands for an id of A.

Most tokens have the same bytes in both vocabularies. A map made beforehand
names, for each id of A, the id of B with its bytes, so these links need no
pair: they are counted in one vector as long as the vocabulary. Only the other
links are shuffled as pairs. When counts go back to the documents, the vectors
and the most common pairs, whose number is bounded, go to every task; only rare
pairs are joined.

Neither vocabulary has a token that crosses from a visible character to a space,
so texts are cut there and each distinct word is aligned once per task.

Texts that are null, empty or changed by an encoder (B turns U+2581 into a
space) have no tokens: their numbers are 0 and their digest is empty. Special
tokens in a text are plain text. Repeated rows count each for itself. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelstack.llm.packing import load_encoding, vocabulary_path
from panelstack.llm.store import keep, read_table
from panelstack.llm.words import text_slices

#: Text aligned at once; its words and links take about a hundred times as much memory.
SLICE_BYTES = 1 << 21
#: Fewer pairs than this are sent to every task.
COMMON_PAIRS = 100_000
#: A space that ends the text begins no word.
WORD_START = re.compile(r"(?<=\S)(?= (?s:.))")

TOKEN_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "same array<int>, same_links array<int>, other array<long>, other_links array<int>"
)
SCORE_SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rare array<struct<pair: long, links: int>>"
)


def piece_vocabulary_path() -> str:
    """The piece vocabulary with 32,000 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Words(NamedTuple):
    """Distinct words aligned; link ``i`` of word ``w`` is at ``first_link[w] + i``."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    first_link: np.ndarray
    n_links: np.ndarray
    links: np.ndarray


class Vocabularies:
    """Both vocabularies, and for each id of A the id of B with the same bytes (-1: none)."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        encoding = load_encoding(byte_path)
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.encode_a, self.encode_b = encoding.encode_ordinary, functools.partial(pieces.encode, num_threads=1)
        self.bytes_a = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self.bytes_b = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.vocab_size())
        ]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, own), np.int64) for own in (self.bytes_a, self.bytes_b))
        # Of a byte and a character with that byte, the character has the greater id and stays.
        ids = {own: i for i, own in enumerate(self.bytes_b) if not (pieces.is_control(i) or pieces.is_unknown(i))}
        self.same = np.array([ids.get(own, -1) for own in self.bytes_a])

    def align(self, words: list[str]) -> Words:
        """Align words that each begin with a space."""
        own_a = [self.encode_a(word) for word in words]
        own_b = self.encode_b([word[1:] for word in words])
        whole = np.array([
            b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == word.encode()
            for a, b, word in zip(own_a, own_b, words)
        ], dtype=bool)
        own_a = [ids if good else [] for ids, good in zip(own_a, whole)]
        own_b = [ids if good else [] for ids, good in zip(own_b, whole)]
        n_a, n_b = (np.fromiter(map(len, own), np.int64, len(words)) for own in (own_a, own_b))
        ids_a, ids_b = (np.fromiter(itertools.chain.from_iterable(own), np.int64) for own in (own_a, own_b))
        # The words are laid end to end, so every word ends a group.
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        cuts, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Between two cuts lies one token of each.
        links = ids_a[np.searchsorted(ends_a, cuts)] * len(self.bytes_b) + ids_b[np.searchsorted(ends_b, cuts)]
        word_ends = np.concatenate([[0], ends_a])[np.cumsum(n_a)]
        last_link, last_group = (np.searchsorted(found, word_ends, side="right") for found in (cuts, shared))
        n_links, n_groups = np.diff(last_link, prepend=0), np.diff(last_group, prepend=0)
        return Words(whole, n_a, n_b, n_groups, self._group_texts(ids_a, ends_a, ids_b, ends_b, shared, last_group), last_link - n_links, n_links, links)

    @staticmethod
    def _group_texts(ids_a, ends_a, ids_b, ends_b, shared, last_group) -> list[str]:
        """The groups of each word, as ``a1,a2|b1;a3|b2``."""
        groups = []
        for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)):
            texts = list(map(str, ids.tolist()))
            lasts = np.searchsorted(ends, shared, side="right").tolist()
            groups.append([",".join(texts[first:last]) for first, last in zip([0, *lasts], lasts)])
        joined = [f"{a}|{b}" for a, b in zip(*groups)]
        lasts = last_group.tolist()
        return [";".join(joined[first:last]) for first, last in zip([0, *lasts], lasts)]


@functools.cache
def load_vocabularies(byte_path: str, piece_path: str) -> Vocabularies:
    return Vocabularies(byte_path, piece_path)


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int, kind: pa.DataType) -> pa.Array:
    """One list per row of the values whose ``rows`` entry, in ascending order, names it."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, kind))


def align_texts(texts: pa.Array, vocabularies: Vocabularies) -> list[pa.Array]:
    """The columns of ``TOKEN_SCHEMA`` after the first, for every text."""
    split = [WORD_START.split(f" {text}") if text else [] for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    coded = pa.array(itertools.chain.from_iterable(split), pa.large_string()).dictionary_encode()
    words, codes = vocabularies.align(coded.dictionary.to_pylist()), coded.indices.to_numpy()
    rows = np.repeat(np.arange(len(split)), sizes)
    lossy = np.bincount(rows, ~words.whole[codes], len(split)) > 0
    codes, rows = codes[~lossy[rows]], rows[~lossy[rows]]
    totals = [np.bincount(rows, own[codes], len(split)).astype(np.int64) for own in (words.n_a, words.n_b, words.n_groups, words.n_links)]
    digests, bounds = [], np.searchsorted(rows, np.arange(len(split) + 1))
    for first, last in zip(bounds, bounds[1:]):
        groups = ";".join(map(words.groups.__getitem__, codes[first:last].tolist()))
        digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    # All links of all words of each text, then each distinct one with its number.
    lengths = words.n_links[codes]
    places = np.arange(lengths.sum()) + np.repeat(words.first_link[codes] - np.cumsum(lengths) + lengths, lengths)
    n_pairs = len(vocabularies.bytes_a) * len(vocabularies.bytes_b)
    found, number = np.unique(np.repeat(rows, lengths) * n_pairs + words.links[places], return_counts=True)
    row, pair = np.divmod(found, n_pairs)
    a, b = np.divmod(pair, len(vocabularies.bytes_b))
    same = vocabularies.same[a] == b
    return [
        *[pa.array(total, pa.int64()) for total in totals], pa.array(digests, pa.string()),
        _lists(a[same], row[same], len(split), pa.int32()), _lists(number[same], row[same], len(split), pa.int32()),
        _lists(pair[~same], row[~same], len(split), pa.int64()), _lists(number[~same], row[~same], len(split), pa.int32()),
    ]


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per document its token, group and link numbers and its distinct links.

    ``same`` holds the ids of A linked to their equals, ``other`` all other
    pairs (id of A times the size of B, plus id of B); ``same_links`` and
    ``other_links`` say how often each is linked.
    """
    names = StructType.fromDDL(TOKEN_SCHEMA).names

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = load_vocabularies(byte_path, piece_path)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                columns = [part.column("doc_id").cast(pa.int64()), *align_texts(part.column("text"), vocabularies)]
                yield pa.record_batch(columns, names=names)

    return documents.select("doc_id", "text").mapInArrow(align, TOKEN_SCHEMA)


def count_same(aligned: DataFrame, size: int) -> np.ndarray:
    """For each of the ``size`` ids of A, how many documents link it to its equal.

    Every task adds up one vector; the driver gets one number per id.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], names=["a", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for a, n in aligned.select("same").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n")).collect():
        counts[a] = n
    return counts


def count_links(documents: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """The aligned documents, the documents of every pair of unlike ids (``pair``, ``n``), and those of every equal pair."""
    aligned = align_tokens(documents, byte_path, piece_path).withColumn("row", F.monotonically_increasing_id())
    aligned = keep(aligned, "aligned")
    pairs = keep(aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    return aligned, pairs, count_same(aligned, len(load_vocabularies(byte_path, piece_path).bytes_a))


def align_documents(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                    common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Per document the numbers of its alignment, and how usual its links are in the corpus.

    ``count_sum`` adds up, over all links, how many documents hold the linked
    pair; ``n_best`` counts the links whose pair is the most usual one of its id
    of A.
    """
    byte_path, piece_path = byte_path or vocabulary_path(), piece_path or piece_vocabulary_path()
    aligned, pairs, same = count_links(documents, byte_path, piece_path)
    size_b = len(load_vocabularies(byte_path, piece_path).bytes_b)
    best = same.copy()
    for a, n in pairs.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n")).collect():
        best[a] = max(best[a], n)
    # Fewer than ``common_pairs`` pairs can each hold more than this share of the whole.
    whole = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = pairs.where(F.col("n") * common_pairs > whole).orderBy("pair").collect()
    known, usual = (np.array([row[name] for row in common], dtype=np.int64) for name in ("pair", "n"))
    spread = documents.sparkSession.sparkContext.broadcast((same, best, known, usual))
    names = StructType.fromDDL(SCORE_SCHEMA).names

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, known, usual = spread.value
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}

            def flat(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                values, links = (column[own].flatten().to_numpy() for own in (name, f"{name}_links"))
                sizes = column[name].value_lengths().to_numpy(zero_copy_only=False)
                return np.repeat(np.arange(batch.num_rows), sizes), values, links.astype(np.int64)

            total, n_best = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            row, ids, links = flat("same")
            np.add.at(total, row, same[ids] * links)
            np.add.at(n_best, row, (same[ids] == best[ids]) * links)
            row, pair, links = flat("other")
            place = np.searchsorted(known, pair)
            found = np.append(known, -1)[place] == pair
            count = usual[place[found]]
            np.add.at(total, row[found], count * links[found])
            np.add.at(n_best, row[found], (count == best[pair[found] // size_b]) * links[found])
            rare = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(links[~found], pa.int32())], ["pair", "links"])
            offsets = np.searchsorted(row[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            own = {"n_best": pa.array(n_best), "count_sum": pa.array(total), "rare": pa.ListArray.from_arrays(offsets, rare)}
            yield pa.record_batch([own.get(name, column.get(name)) for name in names], names=names)

    scored = keep(aligned.mapInArrow(score, SCORE_SCHEMA), "scored")
    highest = pairs.sparkSession.createDataFrame([(a, n) for a, n in enumerate(best.tolist())], "a long, highest long")
    counted = pairs.where(F.col("n") * common_pairs <= whole).withColumn("a", F.expr(f"pair div {size_b}"))
    counted = counted.join(F.broadcast(highest), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("is_best"))
    rare = scored.select("row", F.explode("rare").alias("link")).select("row", "link.pair", "link.links").join(counted, "pair")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("links")).alias("rare_sum")
    )
    return scored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256",
    )


def run_align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents of the folder."""
    return align_documents(read_table(spark, folder, "documents"))
