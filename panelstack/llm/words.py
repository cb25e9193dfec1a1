"""Words of Arrow text columns and their 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend only on the word's bytes, so they are
the same in every task. Two different words collide with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 23
BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[SPACE] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


EXACT_CODES = _byte_codes(False)
#: A to Z count as a to z.
FOLDED_CODES = _byte_codes(True)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; row ``r`` has words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    row_bytes: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text, or one row if that is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    upto = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column (null: empty) and the offsets of its rows in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every row."""
    data, bounds = text_bytes(texts)
    if not len(data):
        empty = np.zeros(0, dtype=np.int64)
        return Words(data, empty, empty, np.zeros(len(bounds), dtype=np.int64), bounds)
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds), bounds)


def hash_words(words: Words, codes: np.ndarray) -> np.ndarray:
    """One hash per word from the codes of its bytes; bytes with code 0 don't count."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    begin = 0
    while begin < len(words.starts):
        end = max(begin + 1, int(np.searchsorted(words.starts, words.starts[begin] + BLOCK_BYTES)))
        starts = words.starts[begin:end] - words.starts[begin]
        part = words.data[words.starts[begin] : words.ends[end - 1]]
        gaps = np.diff(starts, append=len(part))
        places = mix(np.arange(1, gaps.max() + 1, dtype=np.uint64)) | np.uint64(1)
        position = np.arange(len(part)) - np.repeat(starts, gaps)
        out[begin:end] = np.add.reduceat(codes[part] * places[position], starts)
        begin = end
    return mix(out)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words that stay inside one row, and where each run starts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(width):
        total = mix(total + np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + count])
    whole = np.ones(count, dtype=bool)
    for back in range(1, width):
        whole[np.clip(rows[1:-1] - back, 0, count - 1)[(rows[1:-1] - back >= 0) & (rows[1:-1] - back < count)]] = False
    starts = np.flatnonzero(whole)
    return total[starts], starts
