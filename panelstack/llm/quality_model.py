"""Scores text quality with a generalised additive model with pairwise interactions.

Numeric features of a text are cut into bins. Boosting goes round the features
again and again and fits one shallow tree on one feature at a time, which only
changes that feature's lookup table. The pairs of features with the largest
remaining gain then get tables of their own in the same way. A text's score is
the logistic function of the sum of its table entries, so it can be read off
feature by feature.

The model is fitted on at most ``LABELLED_ROWS`` labelled texts, chosen by the
hash of their id; every text is scored. A null text counts as empty and gets a
score like any other. Repeated rows are scored each for itself. With no labels
of one of the classes, every score is the share of good labels (0.5 without
labels). An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm.store import read_table
from panelstack.llm.words import FOLDED_CODES, hash_words, split_words, text_slices

LABELLED_ROWS = 20_000
GOOD_SCORE = 0.7
BINS = 32
ROUNDS = 60
PAIRS = 6
PAIR_ROUNDS = 30
RATE = 0.2
PENALTY = 5.0
LEAVES = 3

#: Bytes whose share in a text is a feature.
BYTE_KINDS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".,;:",
    "shout": b"!?",
    "symbol": b"#*$%&|<>=_~^@/\\{}[]",
    "line_break": b"\n",
    "other_script": range(128, 256),
}
FEATURES = ["words", "word_length", "length_spread", "distinct", "same_as_last", "capitalised", *BYTE_KINDS]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = split_words(texts)
    hashes = hash_words(words, FOLDED_CODES)
    sizes = (words.ends - words.starts).astype(np.float64)

    def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return upto[bounds[1:]] - upto[bounds[:-1]]

    count = np.diff(words.rows)
    some = np.maximum(count, 1)
    mean = per_row(sizes, words.rows) / some
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    first = words.data[words.starts] if len(words.starts) else words.data
    distinct = [len(np.unique(hashes[a:b])) for a, b in zip(words.rows[:-1], words.rows[1:])]
    columns = [
        np.log1p(count), mean, np.sqrt(np.maximum(per_row(sizes**2, words.rows) / some - mean**2, 0)),
        np.array(distinct) / some, per_row(again, words.rows) / some, per_row((first >= 65) & (first <= 90), words.rows) / some,
    ]
    length = np.maximum(np.diff(words.row_bytes), 1)
    for kind in BYTE_KINDS.values():
        member = np.zeros(256, dtype=bool)
        member[list(kind)] = True
        columns.append(per_row(member[words.data], words.row_bytes) / length)
    return np.stack(columns, axis=1)


class AdditiveModel(NamedTuple):
    """``tables[i]`` is the lookup table of feature i; ``pair_tables`` belong to ``pairs``."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, features[:, i], side="right") for i, edges in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values per bin of the best tree with ``LEAVES`` leaves over the sums of one feature's bins."""
    cuts = [0, len(slope)]
    for _ in range(LEAVES - 1):
        best = (1e-9, None)
        for start, end in zip(cuts[:-1], cuts[1:]):
            left, left_weight = np.cumsum(slope[start:end])[:-1], np.cumsum(weight[start:end])[:-1]
            all_slope, all_weight = slope[start:end].sum(), weight[start:end].sum()
            if not len(left):
                continue
            gain = left**2 / (left_weight + PENALTY) + (all_slope - left) ** 2 / (all_weight - left_weight + PENALTY)
            gain -= all_slope**2 / (all_weight + PENALTY)
            best = max(best, (gain.max(), start + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(slope))
    for start, end in zip(cuts[:-1], cuts[1:]):
        out[start:end] = slope[start:end].sum() / (weight[start:end].sum() + PENALTY)
    return out


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts two features once each."""

    def quarters(sums: np.ndarray) -> np.ndarray:
        low = sums.cumsum(0).cumsum(1)
        inner = low[:-1, :-1]
        by_row, by_column = low[:-1, -1:], low[-1:, :-1]
        return np.stack([inner, by_row - inner, by_column - inner, low[-1, -1] - by_row - by_column + inner])

    slopes, weights = quarters(slope), quarters(weight)
    gain = (slopes**2 / (weights + PENALTY)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = slopes[:, i, j] / (weights[:, i, j] + PENALTY)
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gain[i, j]), out


def fit(features: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Boost the tables on labelled rows; ``good`` is 0 or 1."""
    n_features = len(FEATURES)
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    tables = np.zeros((n_features, BINS))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(good) else np.zeros(0) for column in features.T]
    model = AdditiveModel(base, edges, tables, [], np.zeros((0, BINS, BINS)))
    if len(np.unique(good)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(good), base)

    def sums(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        likely = 1 / (1 + np.exp(-total))
        return np.bincount(codes, good - likely, size), np.bincount(codes, likely * (1 - likely), size)

    for _ in range(ROUNDS):
        for feature in range(n_features):
            step = RATE * _tree(*sums(bins[feature], BINS))
            tables[feature] += step
            total += step[bins[feature]]
    codes = {pair: bins[pair[0]] * BINS + bins[pair[1]] for pair in combinations(range(n_features), 2)}

    def quarter_step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        slope, weight = sums(codes[pair], BINS * BINS)
        return _quarters(slope.reshape(BINS, BINS), weight.reshape(BINS, BINS))

    pairs = sorted(codes, key=lambda pair: quarter_step(pair)[0], reverse=True)[:PAIRS]
    pair_tables = np.zeros((PAIRS, BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for place, pair in enumerate(pairs):
            step = RATE * quarter_step(pair)[1]
            pair_tables[place] += step
            total += step.ravel()[codes[pair]]
    return model._replace(pairs=pairs, pair_tables=pair_tables)


def train(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Fit on a sample of labelled documents; ``labels`` has ``doc_id`` and ``quality`` (0 or 1)."""
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = text_features(part.column("text"))
                yield pa.record_batch([part.column("quality"), *[pa.array(c) for c in rows.T]], names=["quality", *FEATURES])

    schema = ", ".join(["quality int", *[f"{name} double" for name in FEATURES]])
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("int"), "text")
    # Sums depend on the order of rows; sorted rows give the same model every time.
    table = texts.mapInArrow(measure, schema).toArrow().sort_by([(name, "ascending") for name in ["quality", *FEATURES]])
    features = np.stack([table[name].to_numpy() for name in FEATURES], axis=1)
    return fit(features, table["quality"].to_numpy().astype(np.float64))


def score_quality(documents: DataFrame, model: AdditiveModel, good_score: float = GOOD_SCORE) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``good_score`` on)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = shared.value.score(text_features(part.column("text")))
                columns = [part.column("doc_id"), pa.array(found), pa.array((found >= good_score).astype(np.int32))]
                yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double, predicted int")


def is_held_out(doc_id: Column) -> Column:
    """Every fourth document by the CRC-32 of its id, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of the folder, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(documents, train(documents, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
