"""Finds all documents whose shingle sets are nearly equal, and their groups.

Two documents are linked when the Jaccard similarity of their sets of 3-word
shingles is at least 0.9. The join loses no link and never compares all pairs:

1. Documents with equal sets are one class and are compared once.
2. Linked sets of similar size differ in few shingles. The range of shingle
   hashes is cut into more segments than there can be differences, so at least
   one segment has the same shingles in both sets. Classes that share a segment
   form a neighbourhood; only classes of one neighbourhood are compared.
3. In a neighbourhood, shingles are hashed into groups and the group counts of
   a set are a point. The points are packed into an R-tree. The sum of the
   smaller counts bounds the overlap of two sets, so boxes and points whose
   bound is too low are skipped. Most sets have no partner within the bound and
   go before any shingles are sent. Surviving pairs are verified on the sets.
4. Links that only join classes already joined are not searched for. The links
   found have the same connected components as all links.

A neighbourhood of any size is split into parts that are compared two by two
in tasks of their own.

A null text has no words. A document without words has an empty set and is
linked with nothing. A document with one or two words has one shingle, the
whole text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstack.llm.graph import components
from panelstack.llm.store import keep, read_table
from panelstack.llm.words import FOLDED_CODES, hash_words, mix, split_words, text_slices, window_hashes

SHINGLE_WORDS = 3
SIMILARITY = (9, 10)
GROUPS = 256
LEAF = 16
PART_ROWS = 1500
#: A segment with fewer shingles says little and doesn't merge neighbourhoods.
STRONG = 3

SET_SCHEMA = "doc_id long, n_shingles long, set_id long"
MEMBER_COLUMNS = ["set_id", "area", "part", "low", "high"]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; A to Z count as a to z."""
    words = split_words(texts)
    hashes = hash_words(words, FOLDED_CODES)
    shingles, starts = window_hashes(hashes, words.rows, width)
    bounds = np.searchsorted(starts, words.rows)
    for row in range(len(texts)):
        first, last = words.rows[row], words.rows[row + 1]
        if last - first >= width:
            yield np.unique(shingles[bounds[row] : bounds[row + 1]])
        elif last > first:
            total = np.zeros(1, dtype=np.uint64)
            for word in hashes[first:last]:
                total = mix(total + word + np.uint64(1))
            yield total
        else:
            yield np.zeros(0, dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for a set, equal for equal sets."""
    return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def size_band(size: int, similarity: tuple[int, int]) -> int:
    """Linked sets lie in the same band or in neighbouring ones."""
    return int(np.floor(np.log(size) / np.log(similarity[1] / similarity[0]) + 1e-9))


def segment_keys(shingles: np.ndarray, similarity: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the set's segments for its own size band and the next: the strong ones and the weak ones.

    With ``spare`` more segments than differences can touch, more than
    ``spare`` segments agree. A set with at most ``spare`` empty segments
    therefore agrees with every partner in one that isn't empty, and only sets
    with more of them need names for empty segments.
    """
    part, whole = similarity
    band = size_band(len(shingles), similarity)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles))])
    strong, weak = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    for own in (band, band + 1):
        differences = int(2 * (whole / part) ** (own + 1) * (whole - part) / (whole + part))
        if not differences:
            continue  # too small to differ and still be linked
        spare = 1 + differences // 12
        segments = differences + 1 + spare
        edges = np.arange(1, segments, dtype=np.uint64) * np.uint64(2**64 // segments)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        names = np.arange(segments, dtype=np.uint64) + np.uint64(own << 32)
        keys, sizes = mix(mix(names) + sums[cuts[1:]] - sums[cuts[:-1]]), np.diff(cuts)
        strong.append(keys[sizes >= STRONG])
        many_empty = (sizes == 0).sum() > spare
        weak.append(keys[(sizes < STRONG) & ((sizes > 0) | many_empty)])
    return np.concatenate(strong), np.concatenate(weak)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The number of shingles in each of ``GROUPS`` groups; they add up to the size of the set."""
    shift = np.uint64(64 - int(np.log2(GROUPS)))
    return np.bincount((mix(shingles) >> shift).astype(np.int64), minlength=GROUPS).astype("<i4")


def describe_sets(documents: DataFrame, similarity: tuple[int, int] = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document the size and name of its set, the set's group counts, and the names of its segments.

    A text that a task has met before gets no counts and segments again.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, names, counts, keys, weak, seen = [], [], [], [], [], set()
                for shingles in shingle_sets(part.column("text"), width):
                    name = set_id(shingles)
                    sizes.append(len(shingles))
                    names.append(name)
                    found = ([], [])
                    new = len(shingles) and name not in seen
                    counts.append(group_counts(shingles).tobytes() if new else None)
                    if new:
                        found = [own.view(np.int64) for own in segment_keys(shingles, similarity)]
                    seen.add(name)
                    keys.append(found[0])
                    weak.append(found[1])
                lists = pa.list_(pa.int64())
                columns = [
                    part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                    pa.array(counts, pa.binary()), pa.array(keys, lists), pa.array(weak, lists),
                ]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "counts", "strong", "weak"])

    schema = f"{SET_SCHEMA}, counts binary, strong array<long>, weak array<long>"
    return documents.select("doc_id", "text").mapInArrow(describe, schema)


def shared_segments(described: DataFrame, column: str) -> DataFrame:
    """``set_id`` and ``key`` of every segment that two or more different sets have, with the smallest such set."""
    keys = described.select("set_id", F.explode(column).alias("key")).repartition("key")
    spread = keys.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    return keys.join(spread.where("least < most"), "key").select("set_id", "key", "least").distinct()


class CountTree:
    """A packed R-tree over the group counts of sets."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        sizes = points.sum(axis=1)
        self.order = np.argsort(sizes, kind="stable")
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.leaves = np.arange(0, len(points), leaf)
        self.highest = np.maximum.reduceat(self.points, self.leaves)
        self.smallest = self.sizes[self.leaves]
        self.leaf = leaf

    def near(self, point: np.ndarray, size: int, similarity: tuple[int, int]) -> np.ndarray:
        """Members whose overlap with the point may reach the similarity."""
        part, whole = similarity
        enough = np.minimum(self.highest, point).sum(axis=1) * (part + whole) >= part * (self.smallest + size)
        rows = (self.leaves[enough][:, None] + np.arange(self.leaf)).ravel()
        rows = rows[rows < len(self.sizes)]
        bound = np.minimum(self.points[rows], point).sum(axis=1)
        return rows[bound * (part + whole) >= part * (self.sizes[rows] + size)]


def have_partners(left: np.ndarray, right: np.ndarray, points: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Which members may be linked to one of the other side, as far as their group counts tell."""
    found = np.zeros(len(points), dtype=bool)
    tree = CountTree(points[right])
    members = right[tree.order]
    for i in left:
        near = members[tree.near(points[i], points[i].sum(), similarity)]
        near = near[near != i]
        found[near] = True
        found[i] |= len(near) > 0
    return found


def link_sets(left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` members that join all that linked pairs would join."""
    part, whole = similarity
    root = np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree = CountTree(np.array([group_counts(sets[i]) for i in right]))
    queries = tree if left is right else CountTree(np.array([group_counts(sets[i]) for i in left]))
    members = right[tree.order]
    links = []
    for place, i in enumerate(left[queries.order]):
        for j in members[tree.near(queries.points[place], len(sets[i]), similarity)]:
            a, b = top(i), top(j)
            if a == b:
                continue
            both = len(sets[i]) + len(sets[j])
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if shared * whole >= part * (both - shared):
                root[a] = b
                links.append((i, j))
    return links


def find_links(documents: DataFrame, described: DataFrame, similarity: tuple[int, int] = SIMILARITY,
               width: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs ``a``, ``b`` of linked sets that connect all linked sets."""
    shared = shared_segments(described, "strong")
    near = components(shared.select("set_id", "least"))
    members = near.select(F.col("node").alias("set_id"), F.col("component").alias("area"))
    members = keep(members, "members")
    # A weak segment matters only if it brings sets of different neighbourhoods together.
    weak = shared_segments(described, "weak").join(members, "set_id", "left")
    weak = weak.select("set_id", "key", F.coalesce("area", "set_id").alias("area"))
    apart = weak.groupBy("key").agg(F.min("area").alias("least"), F.max("area").alias("most")).where("least < most")
    weak = weak.join(apart, "key").select("set_id", F.col("key").alias("area"))
    members = keep(members.union(weak), "members")
    parts = members.groupBy("area").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    members = members.join(parts, "area").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
    # Each member goes to every pair of parts that has its own part in it.
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    members = members.withColumn("other", other).select(
        "set_id", "area", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    holders = described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("counts").alias("counts"))

    def sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        low = np.flatnonzero(rows["part"] == rows["low"])
        return low, low if rows["low"].iat[0] == rows["high"].iat[0] else np.flatnonzero(rows["part"] == rows["high"])

    def drop_lonely(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = sides(rows)
        points = np.stack([np.frombuffer(own, dtype="<i4") for own in rows["counts"]])
        own = have_partners(low, high, points, similarity) if len(low) and len(high) else np.zeros(len(rows), dtype=bool)
        return rows.loc[own, MEMBER_COLUMNS]

    counted = members.join(holders.select("set_id", "counts"), "set_id").select(*MEMBER_COLUMNS, "counts")
    members = counted.groupBy("area", "low", "high").applyInPandas(drop_lonely, counted.drop("counts").schema)
    members = keep(members, "members")
    texts = documents.select("doc_id", "text").join(holders.drop("counts").join(members.select("set_id").distinct(), "set_id"), "doc_id")

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), width))
                # An id that several rows share may also bring another row's text.
                own = [name == set_id(found) for name, found in zip(part.column("set_id").to_pylist(), sets)]
                column = pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("set_id"), column], names=["set_id", "shingles"]).filter(pa.array(own))

    sets = texts.select("set_id", "text").mapInArrow(to_sets, "set_id long, shingles array<long>")
    # A table may hold a document twice; one copy of its set is enough.
    sets = sets.dropDuplicates(["set_id"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [own.view(np.uint64) for own in rows["shingles"]]
        low, high = sides(rows)
        links = link_sets(low, high, sets, similarity) if len(low) and len(high) else []
        names = rows["set_id"].to_numpy()
        return pd.DataFrame({"a": names[[i for i, _ in links]], "b": names[[j for _, j in links]]}, dtype="int64")

    return members.join(sets, "set_id").groupBy("area", "low", "high").applyInPandas(compare, "a long, b long")


def group_similar(documents: DataFrame, similarity: tuple[int, int] = SIMILARITY, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest document id that links lead to."""
    described = keep(describe_sets(documents, similarity, width), "sets")
    linked = components(find_links(documents, described, similarity, width))
    classes = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    named = classes.join(linked, F.col("set_id") == F.col("node"), "left")
    named = named.select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_id", "component_id")
    rows = described.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
    return rows.select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def run_group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents of the folder."""
    return group_similar(read_table(spark, folder, "documents"))
