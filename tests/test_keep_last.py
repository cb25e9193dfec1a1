"""keep_last equals a brute-force pick of the greatest ordering tuple per key.

Rows are random but seeded: one hot key holds about a third of them, copies
repeat whole rows, and some ordering values are NULL.
"""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from panelstack.operators.dedup import keep_last


def brute(rows):
    best = {}
    for key, a, b, payload in rows:
        rank = (a is not None, a if a is not None else 0, b)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, a, b, payload))
    return sorted(v[1] for v in best.values())


def make_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.33 else f"k{rng.randrange(0, 40)}"
        a = None if rng.random() < 0.1 else rng.randrange(0, 1000)
        rows.append((key, a, i, f"p{key}-{a}-{i}"))
    rows += rows[: n // 10]
    return rows


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_keep_last_matches_brute_force(spark, seed):
    rows = make_rows(seed, 600)
    df = spark.createDataFrame(rows, "k string, a int, b int, payload string").repartition(6)
    got = sorted(tuple(r) for r in keep_last(df, ["k"], ["a", "b"]).collect())
    assert got == brute(rows)
