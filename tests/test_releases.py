"""Chapters, status changes and the title index, on made-up rows with written-out results."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.plans import catalog, releases
from panelstack.warehouse import Warehouse

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2026, 12, n, tzinfo=UTC)


def test_gaps_in_chapter_numbers(spark):
    held = {
        "a": ["1", "007", "3", "3", "12.5", "x", None, "9"], "b": ["0", "1", "2"], "c": ["4"], "d": ["12.5", ""], "e": ["1234567890", "2\n"], None: ["5"],
    }
    rows = [(title, number, "en", None) for title, numbers in held.items() for number in numbers]
    rows += [("a", "2", "de", False), ("a", "4", "en", True), ("a", "5", "en", False)]
    chapters = spark.createDataFrame(rows, "manga_id string, chapter_number string, language string, is_unavailable boolean")
    found = {(r.manga_id, r.first_missing, r.last_missing) for r in releases.missing_chapters(chapters).collect()}
    assert found == {("a", 2, 2), ("a", 4, 4), ("a", 6, 6), ("a", 8, 8), ("c", 1, 3)}


def test_followers_around_a_release(spark):
    chapters = [("c1", "a", day(1)), ("c2", "a", day(2)), ("c3", "a", day(4)), ("c4", "b", day(1)), ("c5", None, day(1)), ("c6", "a", None)]
    trends = [("a", day(2), 10), ("a", day(3), 15), ("a", day(3) + dt.timedelta(hours=1), None), ("a", day(5), 12)]
    found = releases.release_followers(
        spark.createDataFrame(chapters, "chapter_id string, manga_id string, published_at timestamp"),
        spark.createDataFrame(trends, "manga_id string, pulled_at timestamp, follows int"),
    ).collect()
    assert {r.chapter_id: (r.follows_before, r.follows_after, r.follows_change) for r in found} == {
        "c1": (None, 10, None), "c2": (10, 15, 5), "c3": (15, 12, -3), "c4": (None, None, None),
    }


def test_numbers_become_plain_text(spark):
    rng = random.Random(1)
    values = [0.0, 12.0, 12.5, 100.0, 0.001, 1e7, 12345678.5, 1.5e-7, 3e20, 1e-300, -0.5, -20.0, 1e300] + [round(rng.uniform(0, 10**rng.randint(0, 9)), 3) for _ in range(300)]
    frame = spark.createDataFrame([(v,) for v in [*values, None, float("nan"), float("inf")]], "x double").coalesce(1)
    found = [r[0] for r in frame.select(releases.plain_number(F.col("x"))).collect()]

    def plain(value):
        text = format(Decimal(repr(value)), "f")
        return text.rstrip("0").rstrip(".") if "." in text else text

    assert found == [*map(plain, values), None, None, None]


def test_stored_chapters_are_upgraded(spark, scratch_dir):
    old = (
        "chapter_id string, manga_id string, volume string, title string, language string, scanlation_group string, uploader string, "
        "external_url string, chapter_number double, pages bigint, is_unavailable boolean, published_at timestamp, readable_at timestamp, ingested_at timestamp"
    )

    def chapter(key, pages=5):
        return key, "m", "", "", "en", None, "someone", "", 12.0, pages, None, day(1), day(1), day(2)

    fresh = {"chapter_id": "b", "title": "New", "ingested_at": day(9)}
    staged = spark.createDataFrame([tuple(fresh.get(name) for name in schemas.STAGED_CHAPTERS.fieldNames())], schemas.STAGED_CHAPTERS)
    warehouse = Warehouse(spark, scratch_dir)
    for _ in range(2):
        found = releases.upgrade_chapters(warehouse, spark.createDataFrame([chapter("a"), chapter("b")], old), staged)
        assert found.schema.simpleString() == schemas.STAGED_CHAPTERS.simpleString()
        rows = {r.chapter_id: r for r in found.collect()}
        assert len(rows) == found.count() == 2 and rows["b"].title == "New" and rows["b"].pages is None
        assert (rows["a"].chapter_number, rows["a"].title, rows["a"].external_url, rows["a"].volume, rows["a"].pages) == ("12", None, None, "", 5)
    with pytest.raises(Exception, match="(?i)overflow"):
        releases.upgrade_chapters(warehouse, spark.createDataFrame([chapter("a", 2**40)], old), staged)
    assert warehouse.read("stg_chapters").count() == 2


def test_titles_stand_in_linguistic_order(spark):
    names = ["b", "Á", "a", "á", "A", " a b", "ab", "Éclair", "eclair", "Zoo", "東京", "9 lives", "øre", "  ", None, "", "a"]
    rows = [(f"{i:02d}", name) for i, name in enumerate(names)]
    found = catalog.title_index(spark.createDataFrame(rows, "manga_id string, title string")).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, len(names) + 1))
    assert [r.title for r in found] == ["9 lives", "a", "a", "A", "á", "Á", " a b", "ab", "b", "eclair", "Éclair", "øre", "Zoo", "東京", "  ", None, ""]
    assert "".join(r.letter or "-" for r in found) == "#AAAAAAABEE#Z#---"
    assert [r.manga_id for r in found if r.title == "a"] == ["02", "16"]
