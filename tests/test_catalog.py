"""Catalogue filters, totals and lookups on small made-up titles."""

import datetime as dt

from panelstack import schemas
from panelstack.plans import catalog

NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def titles(spark, rows):
    cols = schemas.STAGED_MANGA.fieldNames()
    full = [{**dict(zip(cols, [None] * len(cols))), "source": "catalog", "tags": [], **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schemas.STAGED_MANGA)


def table(spark):
    return titles(spark, [
        {"manga_id": "a", "title": "Beta", "status": "ongoing", "content_rating": "safe", "tags": ["Horror"]},
        {"manga_id": "b", "title": None, "status": "ongoing", "content_rating": "safe", "tags": ["Horror", "Action"]},
        {"manga_id": "c", "title": "Alpha", "status": "Ongoing", "content_rating": "safe", "tags": ["Horror"]},
        {"manga_id": "d", "title": "alpha", "status": "ongoing", "content_rating": "erotica", "tags": ["horror"]},
        {"manga_id": "e", "title": "Zed", "status": "completed", "content_rating": None, "tags": ["Action"]},
        {"manga_id": "f", "title": "Alpha", "status": "ongoing", "content_rating": "safe", "tags": ["Horror"]},
    ])


def ids(df):
    return [r.manga_id for r in df.collect()]


def test_defaults_filter_exactly_and_order_by_title_nulls_last(spark):
    page = catalog.list_manga(table(spark))
    assert ids(page) == ["f", "a", "b"]
    assert [r.position for r in page.collect()] == [1, 2, 3]
    assert catalog.list_manga_total(table(spark)).first().total == 3


def test_blank_or_none_switches_a_filter_off(spark):
    everything = catalog.list_manga(table(spark), status=None, tag="", content_rating="", limit=100)
    assert ids(everything) == ["c", "f", "a", "e", "d", "b"]
    rated = catalog.list_manga_total(table(spark), status="", tag=None, content_rating="safe")
    assert rated.first().total == 4


def test_offset_keeps_positions_of_the_full_order(spark):
    page = catalog.list_manga(table(spark), status=None, tag=None, limit=2, offset=2)
    assert [(r.position, r.manga_id) for r in page.collect()] == [(3, "a"), (4, "e")]


def test_lookup_is_exact(spark):
    assert catalog.get_manga(table(spark), "a").count() == 1
    assert catalog.get_manga(table(spark), "A").count() == 0
    assert catalog.get_manga(table(spark), "a").columns == schemas.MANGA_DETAIL
