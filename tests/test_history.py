"""Reports over repeated fetches, on made-up rows with written-out results."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from panelstack import schemas
from panelstack.plans import history

UTC = dt.timezone.utc


def day(n, hour=0):
    return dt.datetime(2026, 12, n, hour, tzinfo=UTC)


def title(manga_id, name, tags=(), status=None):
    tags = [{"attributes": {"name": {"en": tag}}} for tag in tags]
    return {"id": manga_id, "attributes": {"title": {"en": name}, "tags": tags, "status": status}, "relationships": []}


def page(offset, pulled_at, records, total=None):
    body = {"result": "error"} if records is None else {"data": records, "total": total}
    return day(1), day(30), offset, pulled_at, json.dumps(body)


def test_incomplete_fetches_name_the_missing_offsets(spark):
    rows = [
        page(0, day(1), [{}] * 100, 250), page(0, day(1), [{}] * 100, 250), page(100, day(1), None), page(200, day(1), [{}] * 50, 250),
        page(0, day(2), [], 0), page(0, day(3), None), page(0, day(4), [{}] * 3, 3), page(100, day(4), None), page(0, day(5), [{}]),
    ]
    found = history.fetch_completeness(spark.createDataFrame(rows, schemas.TITLE_PAGES)).collect()
    assert {r.pulled_at.day: (r.expected, r.landed, r.missing_offsets, r.complete) for r in found} == {
        1: (250, 150, [100], False), 2: (0, 0, [], True), 3: (None, 0, [0], False), 4: (3, 3, [100], False), 5: (None, 1, [], False),
    }


def test_trends_skip_runs_without_the_title(spark):
    def body(**entries):
        return json.dumps({"statistics": {k: {"follows": f, "rating": {"average": a}} for k, (f, a) in entries.items()}})

    rows = [(day(1), 1, body(a=(10, 7.005), b=(1, None))), (day(1), 2, body(a=(12, 7.0))), (day(2), 1, body(b=(None, 5.0))),
            (day(3), 1, body(a=(9, 8.5), b=(4, 6.0))), (day(4), 1, "{}")]
    found = history.statistics_trends(spark.createDataFrame(rows, schemas.STAT_RESPONSES)).collect()
    changes = {(r.manga_id, r.pulled_at.day): (r.follows, r.follows_change, r.rating_change and float(r.rating_change)) for r in found}
    assert changes == {("a", 1): (12, None, None), ("a", 3): (9, -3, 1.5), ("b", 1): (1, None, None), ("b", 2): (None, None, None),
                       ("b", 3): (4, None, 1.0)}


def test_versions_begin_where_a_title_changes(spark):
    old, new = title("a", "Old"), title("a", "New", ["Horror"])
    rows = [page(0, day(1), [old]), page(0, day(1), [old]), page(0, day(2), [old, {"type": "no id"}]), page(0, day(3), [old, new]),
            page(0, day(4), None), page(0, day(5), [old]), page(0, day(6), [title("b", "Other")])]
    found = history.title_history(spark.createDataFrame(rows, schemas.TITLE_PAGES)).collect()
    spans = {(r.manga_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.title) for r in found}
    assert spans == {("a", 1, 3, "Old"), ("a", 3, 5, "New"), ("a", 5, None, "Old"), ("b", 6, None, "Other")}


def test_suggestions_follow_the_ratings(spark):
    titles = [("a", "A", ["x", "y"]), ("b", "B", ["x"]), ("c", "C", ["x", "y", "z"]), ("d", "D", ["z"]), ("e", None, ["y"]), ("f", "F", None),
              ("g", "G", ["y"])]
    follows = [("a", 4), ("b", 8), ("g", None), ("gone", 1)]
    found = history.suggest_titles(
        spark.createDataFrame(titles, "manga_id string, title string, tags array<string>"),
        spark.createDataFrame(follows, "manga_id string, rating int"),
    ).collect()
    assert [(r.manga_id, r.title, r.score, r.matched_tags) for r in found] == [("c", "C", 5.0, 2), ("e", None, 4.0, 1)]
