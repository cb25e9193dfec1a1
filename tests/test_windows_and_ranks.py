"""Fetch windows, the remote window reader, global positions and percentiles.

Checked against brute-force Python computations on small rows built here,
including a hot group and NULL values. Record ids and times are made up.
"""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.operators.percentiles import approx_percentiles, exact_percentiles
from panelstack.operators.ranking import with_position
from panelstack.plans import crawls
from panelstack.plans.cursors import CursorStore
from panelstack.plans.windows import WindowTooFull, date_windows, first_records, key_batches, split_windows
from panelstack.sources.remote import read_recorded, read_windows
from panelstack.warehouse import Warehouse

UTC = dt.timezone.utc


def d(*args):
    return dt.datetime(*args, tzinfo=UTC)


def windows_of(df):
    return [(r.window_start.replace(tzinfo=UTC), r.window_end.replace(tzinfo=UTC))
            for r in df.orderBy("window_start").collect()]


def test_date_windows(spark):
    assert windows_of(date_windows(spark, d(2024, 1, 1), d(2024, 1, 15), 7)) == [
        (d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 8), d(2024, 1, 15))]
    assert windows_of(date_windows(spark, d(2024, 1, 1), d(2024, 1, 3), 7)) == [(d(2024, 1, 1), d(2024, 1, 3))]
    assert windows_of(date_windows(spark, d(2024, 1, 1), d(2024, 1, 1), 7)) == []


def created(spark, times):
    return spark.createDataFrame([(t,) for t in times], "created_at timestamp")


def test_split_two_hours_cap_two(spark):
    out = split_windows(spark, created(spark, [d(2024, 1, 1, 0, 30), d(2024, 1, 1, 1, 30)]),
                        d(2024, 1, 1), d(2024, 1, 1, 2), days=1, cap=2, min_hours=0.5)
    rows = sorted((r.window_start.replace(tzinfo=UTC), r.window_end.replace(tzinfo=UTC), r.records)
                  for r in out.collect())
    assert rows == [(d(2024, 1, 1, 0), d(2024, 1, 1, 1), 1), (d(2024, 1, 1, 1), d(2024, 1, 1, 2), 1)]


def test_overfull_short_window_fails(spark):
    times = [d(2024, 1, 1, 0, 10)] * 3
    with pytest.raises(WindowTooFull):
        split_windows(spark, created(spark, times), d(2024, 1, 1), d(2024, 1, 1, 0, 30),
                      days=1, cap=2, min_hours=1).collect()


def brute_split(times, start, end, days, cap):
    out, queue = [], []
    a = start
    while a < end:
        queue.append((a, min(a + dt.timedelta(days=days), end)))
        a += dt.timedelta(days=days)
    while queue:
        a, b = queue.pop(0)
        n = sum(1 for t in times if a <= t < b)
        if n >= cap:
            mid = a + dt.timedelta(microseconds=(b - a) // dt.timedelta(microseconds=1) // 2)
            queue[:0] = [(a, mid), (mid, b)]
        else:
            out.append((a, b, n))
    return sorted(out)


def test_split_matches_brute_force_and_tiles(spark):
    rng = random.Random(7)
    start, end = d(2024, 1, 1), d(2024, 2, 3, 5)
    times = [start + dt.timedelta(seconds=rng.randrange(0, 5 * 86400)) for _ in range(400)]
    times += [d(2024, 1, 20) + dt.timedelta(minutes=rng.randrange(0, 600)) for _ in range(300)]
    times += [None, d(2023, 12, 31), end]
    got = sorted((r.window_start.replace(tzinfo=UTC), r.window_end.replace(tzinfo=UTC), r.records)
                 for r in split_windows(spark, created(spark, times), start, end, 7, 50, 1).collect())
    want = brute_split([t for t in times if t is not None], start, end, 7, 50)
    assert got == want
    assert got[0][0] == start and got[-1][1] == end
    assert all(got[i][1] == got[i + 1][0] for i in range(len(got) - 1))


def test_with_position_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(0, 50):03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int").repartition(7)
    got = [(r.position, r.k, r.i) for r in with_position(df, [F.col("k").asc(), F.col("i").asc()]).orderBy("position").collect()]
    want = [(n + 1, k, i) for n, (k, i) in enumerate(sorted(rows))]
    assert got == want


def test_key_batches(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(250)] + [("id0001",), (None,)], "manga_id string")
    out = sorted((r.manga_id, r.batch_no) for r in key_batches(ids, 100).collect())
    assert len(out) == 250
    assert [sum(1 for _, b in out if b == n) for n in range(3)] == [100, 100, 50]
    assert out[0] == ("id0000", 0) and out[-1] == ("id0249", 2)


def exact(values, q):
    xs = sorted(values)
    if not xs:
        return None
    pos = q * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("/hot", round(rng.uniform(0, 500), 3)) for _ in range(3000)]
    rows += [(f"/p{i % 7}", round(rng.uniform(0, 50), 3)) for i in range(200)]
    rows += [(None, 1.0), (None, 2.0), ("/only-null", None), ("/one", 4.25), ("/hot", None)]
    df = spark.createDataFrame(rows, "path string, d double").repartition(5)
    got = {r.path: r for r in exact_percentiles(df, "path", "d", [0.5, 0.95, 0.99]).collect()}
    groups = {}
    for p, v in rows:
        groups.setdefault(p, []).append(v)
    for p, vals in groups.items():
        non_null = [v for v in vals if v is not None]
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            want = exact(non_null, q)
            have = got[p][col]
            if want is None:
                assert have is None
            else:
                assert abs(float(have) - want) <= 0.05 + 1e-9, (p, q, have, want)
        assert got[p].calls == len(vals)


def test_approx_percentiles_within_rank_error(spark):
    rng = random.Random(5)
    rows = [("/a", float(rng.randrange(0, 100000))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "path string, d double")
    row = approx_percentiles(df, "path", "d", [0.5, 0.95, 0.99], 10000).first()
    xs = sorted(v for _, v in rows)
    n = len(xs)
    for q, val in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
        lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
        hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
        assert lo <= val <= hi
    assert row.calls == n


def paged_source(records):
    """A made-up remote source: records sorted by creation time, served a page at a time."""
    ordered = sorted(records, key=lambda r: r["attributes"]["createdAt"])

    def fetch(start, end, offset, limit):
        lower = start.isoformat()
        inside = [r for r in ordered if r["attributes"]["createdAt"] >= lower]
        return [json.dumps(r) for r in inside[offset:offset + limit]]

    return fetch


def test_read_windows_pages_and_stops(spark):
    recs = [{"id": f"r{i}", "attributes": {"createdAt": f"2024-01-0{i}T00:00:00+00:00"}} for i in (1, 2, 3)]
    recs.append({"id": "late", "attributes": {"createdAt": "2024-01-09T00:00:00+00:00"}})
    windows = spark.createDataFrame([(d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 20), d(2024, 1, 27))],
                                    "window_start timestamp, window_end timestamp")
    rows = read_windows(windows, paged_source(recs), page_size=2, max_tasks=2).collect()
    first = sorted((r.page_offset, r.position, r.record_id) for r in rows if r.record_id)
    assert first == [(0, 0, "r1"), (0, 1, "r2"), (2, 0, "r3")]
    empty = [r for r in rows if r.window_start.replace(tzinfo=UTC) == d(2024, 1, 20)]
    assert len(empty) == 1 and empty[0].record is None


def test_windows_over_the_offset_limit_are_read_in_full(spark):
    # Made-up records, some with equal creation times.
    recs = [{"id": f"r{i:03d}", "attributes": {"createdAt": f"2024-01-0{1 + i // 40}T{i % 40 // 3:02d}:00:00+00:00"}}
            for i in range(120)]
    windows = spark.createDataFrame([(d(2024, 1, 1), d(2024, 1, 9))], "window_start timestamp, window_end timestamp")
    rows = read_windows(windows, paged_source(recs), page_size=5, offset_limit=20).collect()
    assert sorted(r.record_id for r in rows) == [r["id"] for r in recs]
    same = [{"id": f"r{i}", "attributes": {"createdAt": "2024-01-01T00:00:00+00:00"}} for i in range(30)]
    with pytest.raises(Exception, match="share one creation time"):
        read_windows(windows, paged_source(same), page_size=5, offset_limit=20).collect()


def recorded(*records):
    return json.dumps({"data": [{"id": i, "attributes": {"createdAt": at}} for i, at in records]})


def test_recorded_answers(spark):
    # Made-up answers, two records a page: an error answered again, a copy, a record on two pages, one beyond the window.
    a, b, late = ("a", "2024-01-01T05:00:00Z"), ("b", None), ("late", "2024-01-09T00:00:00+00:00")
    week, half, cut = (d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 1), d(2024, 1, 4)), (d(2024, 2, 1), d(2024, 2, 8))
    rows = [
        (1, *week, 0, d(2025, 1, 1), '{"result": "error"}'), (1, *week, 0, d(2025, 1, 2), recorded(a, b)),
        (1, *week, 0, d(2025, 1, 2), recorded(a, b)), (1, *week, 2, d(2025, 1, 3), recorded(b, late)),
        (1, *week, 4, d(2025, 1, 3), recorded(("after the end", None))), (1, *half, 0, d(2025, 1, 4), recorded(a)),
        (1, *cut, 0, d(2025, 1, 5), recorded(("cut off", None), b)), (1, *cut, 4, d(2025, 1, 5), recorded()),
        (2, *week, 0, d(2025, 1, 5), recorded((None, None))),
    ]
    found = read_recorded(spark.createDataFrame(rows, schemas.SOURCE_PAGES), page_size=2).collect()
    assert {(r.crawl_no, r.record_id, r.window_end.day, r.page_offset, r.position) for r in found} == {(1, "a", 8, 0, 0), (1, "b", 8, 2, 0)}
    assert len(found) == 2


def test_a_crawl_is_loaded_up_to_its_first_gap(spark, scratch_dir):
    # Made-up crawl: a full window in two halves, an empty window, a failed one, and one behind it.
    def window(first, last, *records, crawl=1):
        return crawl, d(2024, 1, first), d(2024, 1, last), 0, d(2025, 1, 1), recorded(*records) if records != (None,) else "{}"

    rows = [
        window(1, 9, *[("full", None)] * 100), window(1, 5, ("a", None), ("a", None), ("b", None)), window(5, 9, ("c", None)), window(9, 12),
        window(12, 15, None), window(15, 20, ("behind", None)), window(1, 5, None, crawl=2), window(5, 9, ("x", None), crawl=2),
    ]
    warehouse = Warehouse(spark, scratch_dir)
    cursors = CursorStore(warehouse)

    def load(answers):
        found = crawls.load_crawl(warehouse, cursors, spark.createDataFrame(answers, schemas.SOURCE_PAGES), d(2025, 2, 1), windows_per_write=2)
        titles = {r.manga_id for r in warehouse.read("raw_titles", schemas.RAW_TITLES).collect()}
        return {(r.crawl_no, r.window_start.day, r.window_end.day, r.records) for r in found.collect()}, titles, cursors.get("load_crawl_1").day

    first = {(1, 1, 5, 2), (1, 5, 9, 1), (1, 9, 12, 0)}
    assert load(rows + rows[:3]) == (first, {"a", "b", "c"}, 12)
    assert cursors.get("load_crawl_2") is None
    later = load([*rows, window(12, 15, ("d", None))])
    assert later == (first | {(1, 12, 15, 1), (1, 15, 20, 1)}, {"a", "b", "c", "d", "behind"}, 20)


def test_a_cap_across_windows_equals_a_full_sort(spark):
    rng = random.Random(5)
    rows = [(f"c{i:03d}", d(2024, 1, 1) + dt.timedelta(hours=rng.choice([0, 5, 170, 171, 400, 700, rng.randint(0, 900)])), "en") for i in range(60)]
    outside = [("early", d(2023, 12, 31), "en"), ("late", d(2024, 2, 10), "en"), ("other", d(2024, 1, 2), "de"), ("none", None, "en")]
    created = spark.createDataFrame([*rows, *outside], "chapter_id string, created_at timestamp, language string")
    ordered = [key for _, key in sorted((at, key) for key, at, _ in rows)]
    for cap in (0, 1, 17, 40, 59, 60, 100):
        found = first_records(created, d(2024, 1, 1), d(2024, 2, 10), cap).collect()
        assert sorted(r.chapter_id for r in found) == sorted(ordered[:cap])
