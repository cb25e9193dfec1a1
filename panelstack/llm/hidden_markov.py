"""A hidden Markov language model, trained by Baum-Welch over a whole corpus.

Tokens are words in lower case (A to Z only) and one end token per text. Frequent words are
symbols of their own. All other words are sorted by their last two bytes into
classes, and a class is one symbol; within it a word has the share
(count + 0.1) / (class count + 0.1 * (class words + 1)), where an unseen word
has count 0. Hidden states therefore see an alphabet of bounded size while
every word keeps its own count.

The training texts are stored once as symbols, in segments of at most
``SEGMENT`` tokens. A few iterations on a small sample of segments break the
symmetry between states. Every following pass runs the scaled forward-backward
recursion over all segments, sums the expected counts of all partitions, and
re-estimates the model from them, until the likelihood hardly rises. Scoring
runs the forward recursion over each whole text, so a score is the exact
probability under the model.

A null or empty text is the end token alone. Repeated rows count and are scored
each for itself. Without training texts every word is unseen. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm.store import keep, read_table
from panelstack.llm.words import FOLDED_CODES, hash_words, mix, split_words, text_slices

STATES = 8
#: Training ends once a pass gains less than this per token (natural logarithm), and after ``MOST_PASSES`` in any case.
LEAST_GAIN = 0.002
MOST_PASSES = 20
ADDED = 0.1
CLASSES = 1024
#: Words whose counts every task holds, and words that are symbols of their own.
LEXICON_WORDS = 1 << 18
SYMBOL_WORDS = 1 << 15
SEGMENT = 512
SAMPLE_SEGMENTS = 1000
SAMPLE_ITERATIONS = 15
PRIOR = 200.0
#: Text or tokens that one task turns into numbers at a time.
ENCODE_BYTES = 1 << 22
TRAIN_TOKENS = 1 << 19

END = np.int64(-(1 << 62))


class Lexicon(NamedTuple):
    """Counts of frequent words, and how words map to symbols.

    ``symbols[i]`` is the symbol of ``words[i]``, below ``CLASSES`` if it is
    the class of the word's ending.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_share: np.ndarray
    totals: np.ndarray


class Model(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all tokens and the bounds of each text; the low bits of an id are the class of the word's ending."""
    words = split_words(texts)
    hashes = hash_words(words, FOLDED_CODES)
    if len(hashes):
        last = FOLDED_CODES[words.data[words.ends - 1]]
        before = FOLDED_CODES[words.data[np.maximum(words.ends - 2, words.starts)]]
        ending = mix(last + before * np.uint64(3)) % np.uint64(CLASSES)
        hashes = hashes - hashes % np.uint64(CLASSES) + ending
    bounds = words.rows + np.arange(len(words.rows))
    ids = np.full(len(hashes) + len(texts), END, dtype=np.int64)
    inside = np.ones(len(ids), dtype=bool)
    inside[bounds[1:] - 1] = False
    ids[inside] = hashes.view(np.int64)
    return ids, bounds


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` for every token id of the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 25):
                words, counts = np.unique(token_ids(part.column("text"))[0], return_counts=True)
                yield pa.record_batch([pa.array(words), pa.array(counts, pa.int64())], names=["word", "count"])

    partial = texts.select("text").mapInArrow(count, "word long, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def _least_count(sizes: dict[int, int], most: int) -> int:
    """The smallest power-of-two-eighth count that at most ``most`` words reach."""
    kept, least = 0, None
    for level in sorted(sizes, reverse=True):
        kept += sizes[level]
        if kept > most:
            break
        least = level
    return least if least is not None else max(sizes, default=0) + 1


def build_lexicon(counts: DataFrame, lexicon_words: int = LEXICON_WORDS, symbol_words: int = SYMBOL_WORDS) -> tuple[Lexicon, Column]:
    """The lexicon of a count table, and the condition for words that it leaves out.

    The driver gets at most ``lexicon_words`` words and one row per class.
    """
    level = F.floor(F.log2("count") * 8)
    sizes = {row.level: row["count"] for row in counts.groupBy(level.alias("level")).count().collect()}
    known = level >= _least_count(sizes, lexicon_words)
    own = (level >= _least_count(sizes, symbol_words)) & (F.col("count") > 1)
    table = counts.where(known).select("word", "count", own.alias("own")).toArrow().sort_by("word")
    words, number = table["word"].to_numpy(), table["count"].to_numpy()
    own_words = table["own"].to_numpy()
    symbols = words % CLASSES
    symbols[own_words] = CLASSES + np.arange(own_words.sum())
    ending = F.pmod("word", F.lit(CLASSES))
    sums = counts.groupBy(ending.alias("ending")).agg(
        F.sum(F.when(~own, F.col("count"))).alias("tokens"), F.count(F.when(~own, 1)).alias("words"),
        F.sum("count").alias("all_tokens"), F.count("*").alias("all_words"),
    ).collect()
    mass, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in sums:
        mass[row.ending], types[row.ending] = row.tokens or 0, row.words
    totals = np.array([sum(row.all_tokens for row in sums), sum(row.all_words for row in sums)], dtype=np.int64)
    return Lexicon(words, number, symbols, mass + ADDED * (types + 1), totals), ~known


def look_up(lexicon: Lexicon, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and count of each token; the count is 0 for words outside the lexicon."""
    if not len(lexicon.words):
        return ids % CLASSES, np.zeros(len(ids), dtype=np.int64)
    distinct, codes = np.unique(ids, return_inverse=True)
    place = np.minimum(np.searchsorted(lexicon.words, distinct), len(lexicon.words) - 1)
    found = lexicon.words[place] == distinct
    symbols = np.where(found, lexicon.symbols[place], distinct % CLASSES)
    return symbols[codes], np.where(found, lexicon.counts[place], 0)[codes]


def cut_segments(bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segments of at most ``longest`` tokens, longest first."""
    lengths = np.diff(bounds)
    pieces = -(-lengths // longest)
    first = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(bounds[:-1], pieces) + nth * longest
    sizes = np.minimum(longest, np.repeat(bounds[1:], pieces) - starts)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def active_counts(sizes: np.ndarray) -> np.ndarray:
    """How many of the sequences, longest first, have a token at each time."""
    return np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")


def by_time(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of the sequences, longest first, sorted by time, and the bounds of each time.

    The tokens of one time then lie side by side, and a recursion takes them in one step.
    """
    active = active_counts(sizes)
    bounds = np.concatenate([[0], np.cumsum(active)])
    nth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], active)
    return starts[nth] + np.repeat(np.arange(len(active)), active), bounds


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> tuple[Model, float]:
    """Expected counts of starts, steps and emissions (the Baum-Welch E step), and the log likelihood."""
    places, times = by_time(*cut_segments(bounds, SEGMENT))
    symbols = symbols[places]
    step = model.step.astype(np.float32)
    emit = np.take(model.emit.T.astype(np.float32), symbols, axis=1)
    ahead, scale = np.empty_like(emit), np.empty(len(symbols), dtype=np.float32)
    spans = [slice(*span) for span in zip(times[:-1], times[1:])]
    for time, at in enumerate(spans):
        now, n = ahead[:, at], at.stop - at.start
        now[:] = step.T @ ahead[:, times[time - 1] : times[time - 1] + n] if time else model.start[:, None]
        now *= emit[:, at]
        scale[at] = now.sum(axis=0)
        now /= scale[at]
    steps = np.zeros_like(model.step)
    back = np.ones_like(ahead[:, spans[0]]) if spans else ahead
    for time in range(len(spans) - 1, 0, -1):
        at, n = spans[time], spans[time].stop - spans[time].start
        arriving = emit[:, at] * back[:, :n]
        arriving /= scale[at]
        steps += ahead[:, times[time - 1] : times[time - 1] + n] @ arriving.T
        ahead[:, at] *= back[:, :n]
        back[:, :n] = step @ arriving
    first = ahead[:, : back.shape[1]]
    first *= back
    emitted = [np.bincount(symbols, shares, len(model.emit)) for shares in ahead]
    counts = Model(first.sum(axis=1, dtype=np.float64), steps * model.step, np.stack(emitted, axis=1))
    return counts, float(np.log(scale).sum(dtype=np.float64))


def estimate(counts: Model, prior: np.ndarray) -> Model:
    """The model that fits expected counts, smoothed with the overall symbol shares (the M step)."""
    start = counts.start + 1.0
    step = counts.step + 1.0
    emit = counts.emit + PRIOR * prior[:, None]
    return Model(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def symbol_shares(lexicon: Lexicon) -> np.ndarray:
    """Overall share of every symbol."""
    own = lexicon.symbols >= CLASSES
    mass = np.concatenate([lexicon.class_share, lexicon.counts[own] + ADDED])
    return mass / mass.sum()


def encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The ``symbols`` of all texts, one row per segment."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", ENCODE_BYTES):
                ids, bounds = token_ids(part.column("text"))
                symbols = look_up(shared.value, ids)[0].astype(np.int32)
                cuts = np.sort(np.append(cut_segments(bounds, SEGMENT)[0], len(symbols)))
                yield pa.record_batch([pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(symbols))], names=["symbols"])

    return texts.select("text").mapInArrow(segments, "symbols array<int>")


def first_model(segments: DataFrame, prior: np.ndarray, states: int) -> Model:
    """A model that tells the states apart, from about ``SAMPLE_SEGMENTS`` different segments.

    They are those with the smallest hashes. The limit follows from the number
    of segments, so each task picks its own and no others are moved.
    """
    noise = mix(np.arange(1, len(prior) * states + 1, dtype=np.uint64)).reshape(-1, states) / 2.0**64
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = Model(np.full(states, 1 / states), step, prior[:, None] * (0.5 + noise))
    model = model._replace(emit=model.emit / model.emit.sum(axis=0))
    one_in = max(1, segments.count() // SAMPLE_SEGMENTS)
    picked = segments.select(F.xxhash64("symbols").alias("hash"), "symbols").where(F.pmod("hash", F.lit(one_in)) == 0)
    different = picked.groupBy("hash").agg(F.first("symbols").alias("symbols"))
    rows = different.orderBy("hash").limit(2 * SAMPLE_SEGMENTS).toArrow()["symbols"].to_pylist()
    if rows:
        symbols, bounds = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
        for _ in range(SAMPLE_ITERATIONS):
            model = estimate(expected_counts(model, symbols, bounds)[0], prior)
    return model


def token_slices(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The values and bounds of the lists, about ``TRAIN_TOKENS`` values at a time."""
    bounds, values, at = lists.offsets.to_numpy(), lists.values.to_numpy(), 0
    while at < len(lists):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + TRAIN_TOKENS, side="right")) - 1)
        yield values[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def passes(segments: DataFrame, model: Model, prior: np.ndarray) -> Iterator[tuple[Model, float, float]]:
    """Baum-Welch passes over all segments, without end.

    Each gives the new model, the number of tokens, and the log likelihood of the
    model before it, together with that of its smoothing. This sum rises with
    every pass. A pass brings one row per symbol to the driver.
    """
    states = len(model.start)
    names = [f"state_{state}" for state in range(states)]
    schema = ", ".join(["symbol long", *[f"{name} double" for name in names]])
    while True:
        current = segments.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterable[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for symbols, bounds in token_slices(batch.column("symbols")):
                    counts, likelihood = expected_counts(current.value, symbols, bounds)
                    # Starts, steps and the likelihood follow the emissions as rows of their own.
                    rows = np.vstack([counts.emit, counts.start, counts.step, np.full(states, likelihood)])
                    total = rows if total is None else total + rows
            if total is not None:
                used = np.flatnonzero(total.any(axis=1))
                yield pa.record_batch([pa.array(used), *[pa.array(column) for column in total[used].T]], names=["symbol", *names])

        partial = segments.select("symbols").mapInArrow(expect, schema)
        sums = partial.groupBy("symbol").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        rows = np.zeros((len(prior) + 2 + states, states))
        rows[sums["symbol"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names], axis=1)
        emit, start, step, likelihood = rows[: len(prior)], rows[len(prior)], rows[len(prior) + 1 : -1], rows[-1, 0]
        smoothing = np.log(model.start).sum() + np.log(model.step).sum() + PRIOR * (prior @ np.log(model.emit)).sum()
        model = estimate(Model(start, step, emit), prior)
        yield model, emit.sum(), likelihood + smoothing


def train(texts: DataFrame, lexicon: Lexicon, states: int = STATES, least_gain: float = LEAST_GAIN) -> Model:
    """Baum-Welch over all texts until a pass gains less than ``least_gain`` per token."""
    prior = symbol_shares(lexicon)
    segments = keep(encode(texts, lexicon), "segments")
    model, before = first_model(segments, prior, states), -np.inf
    for model, tokens, likelihood in islice(passes(segments, model, prior), MOST_PASSES):
        if likelihood - before <= least_gain * tokens:
            break
        before = likelihood
    return model


def log10_likelihood(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The exact log10 probability of every symbol sequence, by the scaled forward recursion."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    places, times = by_time(bounds[:-1][order], np.diff(bounds)[order])
    symbols, emit, back_step = symbols[places], np.ascontiguousarray(model.emit.T), model.step.T.copy()
    total = np.zeros(len(order))
    state = None
    for begin, end in zip(times[:-1], times[1:]):
        n = end - begin
        now = np.take(emit, symbols[begin:end], axis=1)
        now *= model.start[:, None] if state is None else back_step @ state[:, :n]
        scale = now.sum(axis=0)
        state = now / scale
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def score(documents: DataFrame, counts: DataFrame, lexicon: Lexicon, model: Model, rare: Column) -> DataFrame:
    """Add token counts, the unigram score and the model's score to every document.

    Words outside the lexicon are first scored as unseen; a join with the count
    table then adds what their counts are worth. No such word is frequent, so
    the join has no hot key.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((lexicon, model))
    tokens, words = (int(total) for total in lexicon.totals)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        unseen = np.log10(ADDED / (tokens + ADDED * (words + 1)))
        in_class = np.log10(ADDED / lexicon.class_share)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, bounds = token_ids(part.column("text"))
                symbols, number = look_up(lexicon, ids)
                gain = np.log10((number + ADDED) / ADDED)
                shared_symbol = symbols < CLASSES
                inside = np.where(shared_symbol, in_class[np.where(shared_symbol, symbols, 0)] + gain, 0.0)
                outside = np.flatnonzero(number == 0)
                rest = pa.ListArray.from_arrays(np.searchsorted(outside, bounds).astype(np.int32), pa.array(ids[outside]))
                firsts = bounds[:-1]
                columns = [
                    part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat((number > 0).astype(np.int64), firsts)),
                    pa.array(np.add.reduceat(gain + unseen, firsts)),
                    pa.array(log10_likelihood(model, symbols, bounds) + np.add.reduceat(inside, firsts)), rest,
                ]
                yield pa.record_batch(columns, names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rest array<long>"
    first = documents.select("doc_id", "held_out", "text").mapInArrow(measure, schema)
    first = keep(first.withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = first.select("row", F.explode("rest").alias("word")).join(counts.where(rare), "word")
    gains = rest.groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10((F.col("count") + ADDED) / ADDED)).alias("gain")
    )
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return first.join(gains, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them."""
    rows = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = keep(count_words(training), "counts")
    lexicon, rare = build_lexicon(counts)
    model = train(training, lexicon)
    return score(rows, counts, lexicon, model, rare)


def run_score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of the folder, a tenth of them held out of training by the CRC-32 of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_documents(read_table(spark, folder, "documents"), held_out)
