"""Packs documents into training sequences of a fixed length by vector best fit.

Every piece of a document needs three things of its sequence: room for its
tokens, a place among the documents a sequence may hold, and attention cost
(the square of its length). A sequence takes a piece only if all three fit.
Among the sequences that can take it, the best is the one whose remaining
capacities have the smallest weighted norm afterwards, or the largest weighted
dot product with the piece's needs.

Pieces of one length are interchangeable, so the choice is made on the number
of pieces per length, a table with at most as many rows as a sequence has
tokens. Longest lengths go first. The resulting placements say which run of
the pieces of a length goes to which run of sequences; Spark numbers the
pieces of each length and joins them with that small table. The work on the
driver therefore doesn't grow with the corpus, and the packing is as tight as
if one machine had seen all pieces.

``<|endoftext|>`` in a text is one token of its own, as the vocabulary defines it.
A null text counts as empty, and an empty document is its end token alone.
Repeated rows are packed each for itself. An empty table gives no pieces.
Other columns of the documents are ignored.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstack.llm.store import keep, read_table
from panelstack.llm.words import text_slices

TOKENS = 1024
END_ID = 2
SLICE_BYTES = 1 << 25
SALTS = 256

#: Text that is one token, whatever stands around it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# An empty word, or one that ends in white space of any script.
BLANK_END = r"^$|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]$"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACEMENT_SCHEMA = (
    "length long, first_item long, last_item long, first_sequence long, per_sequence long, offset long"
)


def vocabulary_path() -> str:
    """The byte-level vocabulary with 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def load_encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


class TextEncoder:
    """Token ids of many texts, encoding each distinct word only once.

    The vocabulary never joins a character with a following space, so a text
    may be cut before every space that follows a visible character. All
    distinct words are encoded as one text with a space before each; a token
    that begins with a space then begins a word. Texts with a space after other
    white space are encoded whole.
    """

    def __init__(self, path: str):
        encoding = load_encoding(path)
        self.encode = functools.partial(encoding.encode_to_numpy, allowed_special="all")
        self.begins_word = np.array([encoding.decode_single_token_bytes(i)[:1] == b" " for i in range(encoding.n_vocab)])

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary
        codes = coded.indices.to_numpy().astype(np.int64)
        blank_end = pc.match_substring_regex(words, BLANK_END)
        ends_blank = blank_end.to_numpy(zero_copy_only=False)
        spaced = np.concatenate([[0], np.cumsum(ends_blank[codes])])
        whole = spaced[np.maximum(bounds[1:] - 1, bounds[:-1])] > spaced[bounds[:-1]]
        firsts = [self.encode(word) for word in words.take(pa.array(codes[bounds[:-1]])).to_pylist()]
        # A word that ends in white space stands last in its text, or the text is encoded whole.
        lasts = {code: self.encode(" " + words[code].as_py()) for code in np.flatnonzero(ends_blank)}
        plain = pc.if_else(blank_end, ".", words)
        inner = self.encode(" " + " ".join(plain.to_pylist()))
        begins = np.flatnonzero(self.begins_word[inner])
        sizes = np.diff(begins, append=len(inner))
        extra = [*lasts.values(), *firsts]
        extra_sizes = np.fromiter(map(len, extra), dtype=np.int64, count=len(extra))
        begins = np.concatenate([begins, len(inner) + np.cumsum(extra_sizes) - extra_sizes])
        sizes = np.concatenate([sizes, extra_sizes])
        renamed = np.arange(len(words))
        renamed[list(lasts)] = len(words) + np.arange(len(lasts))
        codes = renamed[codes]
        codes[bounds[:-1]] = len(words) + len(lasts) + np.arange(len(texts))
        flat = np.concatenate([inner, *extra])
        for row in range(len(texts)):
            if whole[row]:
                yield self.encode(texts[row].as_py())
                continue
            own = codes[bounds[row] : bounds[row + 1]]
            lengths = sizes[own]
            ends = np.cumsum(lengths)
            yield flat[np.arange(ends[-1]) + np.repeat(begins[own] - ends + lengths, lengths)]


def cut_pieces(n_ids: int, tokens: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece; only the first piece of a long document may be shorter."""
    end = n_ids if n_ids <= tokens else n_ids % tokens or tokens
    start = 0
    while start < n_ids:
        yield start, end
        start, end = end, end + tokens


def tokenize(documents: DataFrame, vocabulary: str, tokens: int = TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``tokens`` ids: its document, place, length and the checksum of its ids.

    A document is the ids of its text and then ``end_id``. ``start`` counts the
    document's ids before the piece. ``ids_crc32`` is the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(part.column("text"))):
                    ids = np.concatenate([ids, end]).astype("<u4")
                    for place, (start, stop) in enumerate(cut_pieces(len(ids), tokens)):
                        rows.append((doc_id, place, start, stop - start, zlib.crc32(ids[start:stop])))
                columns = list(zip(*rows))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ("doc_id", "piece", "start", "length", "ids_crc32")
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(encode, PIECE_SCHEMA)


def place_lengths(
    counts: dict[int, int],
    tokens: int = TOKENS,
    documents: int = TOKENS,
    attention: int = TOKENS * TOKENS,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    rule: str = "norm",
) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length; rows as in ``PLACEMENT_SCHEMA``.

    ``rule`` is "norm" (smallest weighted residual norm) or "dot" (largest
    weighted dot product). Sequences with equal contents are handled as runs.
    """
    capacity = np.array([tokens, documents, attention], dtype=np.int64)
    scale = np.array(weights) / capacity**2
    left = np.zeros((0, 3), dtype=np.int64)
    runs: list[tuple[int, int]] = []
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], dtype=np.int64)
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        item, total = 0, counts[length]
        while item < total:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if not len(fits):
                break
            if rule == "dot":
                best = fits[np.argmax((left[fits] * need) @ scale)]
            else:
                best = fits[np.argmin(((left[fits] - need) ** 2) @ scale)]
            first, size = runs[best]
            taken = min(size, total - item)
            placed.append((length, item, item + taken, first, 1, tokens - int(left[best][0])))
            item += taken
            if taken < size:
                runs.append((first + taken, size - taken))
                left = np.vstack([left, left[best]])
            runs[best] = (first, taken)
            left[best] -= need
        each = int((capacity // need).min())
        for per, size in ((each, (total - item) // each), ((total - item) % each, 1)):
            if per and size:
                placed.append((length, item, item + per * size, opened, per, 0))
                runs.append((opened, size))
                left = np.vstack([left, capacity - per * need])
                item, opened = item + per * size, opened + size
        open_runs = left[:, :2].min(axis=1) > 0
        left, runs = left[open_runs], [run for run, is_open in zip(runs, open_runs) if is_open]
    return placed


def number_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``item``: 0, 1, 2, ... within each length.

    Each length is dealt over ``SALTS`` groups, so a length that holds a large
    share of all pieces is numbered by many tasks.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "salt", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    numbered = salted.withColumn("inside", inside).join(sizes, ["length", "salt"])
    return numbered.withColumn("item", F.col("before") + F.col("inside")).drop("salt", "inside", "before")


def pack(pieces: DataFrame, tokens: int = TOKENS, **limits) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; see ``place_lengths`` for the limits.

    ``pieces`` is read twice and should be a stored table. The driver gets one
    row per length, at most ``tokens`` rows.
    """
    spark = pieces.sparkSession
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    placements = F.broadcast(spark.createDataFrame(place_lengths(counts, tokens, **limits), PLACEMENT_SCHEMA))
    numbered = number_by_length(pieces).alias("p")
    joined = numbered.join(
        placements.alias("q"),
        (F.col("p.length") == F.col("q.length"))
        & (F.col("item") >= F.col("first_item"))
        & (F.col("item") < F.col("last_item")),
    )
    place = F.col("item") - F.col("first_item")
    return joined.select(
        *[F.col(f"p.{name}") for name in pieces.columns],
        (F.col("first_sequence") + F.expr("(item - first_item) div per_sequence")).alias("sequence_id"),
        (F.col("q.offset") + place % F.col("per_sequence") * F.col("p.length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences of 1,024 tokens."""
    return pack(keep(tokenize(documents, vocabulary or vocabulary_path()), "pieces"))


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed."""
    return pack_documents(read_table(spark, folder, "documents"))
