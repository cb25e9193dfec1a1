"""Edge cases of staging, follows, availability, ordering, merges and cursors.

All ids, titles and payloads below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelstack import schemas
from panelstack.functions.payload import display_title
from panelstack.operators.merge import SchemaDriftError, assert_same_schema, upsert_keep, upsert_newest
from panelstack.plans import catalog, raw, staging
from panelstack.plans.cursors import CursorStore, resolve_since
from panelstack.sources.pages import rejected_pages, unpack_pages, unpack_ratings
from panelstack.warehouse import Warehouse

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 12, 31, tzinfo=UTC)
T0 = dt.datetime(2026, 12, 1, tzinfo=UTC)


def manga(spark, record: dict):
    raw_rows = spark.createDataFrame([(record["id"], T0, json.dumps(record))],
                                     "manga_id string, pulled_at timestamp, payload string")
    return staging.stage_manga(raw_rows, NOW).first()


def chapter(spark, record: dict):
    raw_rows = spark.createDataFrame([(record["id"], None, T0, json.dumps(record))], schemas.RAW_CHAPTERS)
    return staging.stage_chapters(raw_rows, NOW).first()


def title_record(**attrs):
    base = {"id": "m-1", "type": "manga", "attributes": {"title": {"en": "A"}}}
    base["attributes"].update(attrs.pop("attributes", {}))
    base.update(attrs)
    return base


def test_title_language_fallback(spark):
    assert manga(spark, title_record(attributes={"title": {"en": "", "ja-ro": "B"}})).title == ""
    assert manga(spark, title_record(attributes={"title": {"zh": "Z", "ja": "J"}})).title is None
    assert manga(spark, title_record(attributes={"title": {"ja-ro": "R"}})).title == "R"


def test_description_not_an_object(spark):
    row = manga(spark, title_record(attributes={"description": [], "status": "ongoing"}))
    assert row.description is None and row.status == "ongoing"


def test_tags_repeated_missing_en_and_absent(spark):
    tags = [{"attributes": {"name": {"en": "B"}}}, {"attributes": {"name": {"en": "A"}}},
            {"attributes": {"name": {"en": "B"}}}, {"attributes": {"name": {"ja": "X"}}}]
    assert manga(spark, title_record(attributes={"tags": tags})).tags == ["A", "B"]
    assert manga(spark, title_record(attributes={"tags": None})).tags == []
    assert manga(spark, title_record()).tags == []


def test_authors_keep_repeats_and_nulls(spark):
    rels = [{"type": "author", "attributes": {"name": "P"}}, {"type": "author", "attributes": {"name": "P"}},
            {"type": "author", "attributes": {"name": None}}, {"type": "author"},
            {"type": "artist", "attributes": {"name": "Q"}}]
    row = manga(spark, title_record(relationships=rels))
    assert row.authors == ["P", "P", None]
    assert row.artists == ["Q"]
    assert manga(spark, title_record()).authors == []


def test_cover_from_first_cover_only(spark):
    rels = [{"type": "cover_art", "attributes": {}}, {"type": "cover_art", "attributes": {"fileName": "f.jpg"}}]
    assert manga(spark, title_record(relationships=rels)).cover_url is None
    rels = [{"type": "cover_art", "attributes": {"fileName": "f.jpg"}}]
    assert manga(spark, title_record(relationships=rels)).cover_url == "https://covers.example.org/covers/m-1/f.jpg"


def test_year_blank_is_null(spark):
    assert manga(spark, title_record(attributes={"year": ""})).year is None
    assert manga(spark, title_record(attributes={"year": 1989})).year == 1989


def chapter_record(**attrs):
    base = {"id": "c-1", "type": "chapter", "attributes": {"volume": "1", "chapter": "2", "pages": 3},
            "relationships": [{"id": "g-1", "type": "scanlation_group"}, {"id": "m-1", "type": "manga"}]}
    base["attributes"].update(attrs.pop("attributes", {}))
    base.update(attrs)
    return base


def test_chapter_blanks(spark):
    row = chapter(spark, chapter_record(attributes={"volume": "", "chapter": "", "title": "", "externalUrl": ""}))
    assert row.volume == "" and row.chapter_number is None and row.title is None and row.external_url is None


def test_chapter_parent_and_group(spark):
    row = chapter(spark, chapter_record())
    assert row.manga_id == "m-1" and row.scanlation_group is None
    rels = [{"type": "scanlation_group", "attributes": {}}, {"type": "scanlation_group", "attributes": {"name": "G2"}}]
    row = chapter(spark, chapter_record(relationships=rels))
    assert row.manga_id is None and row.scanlation_group == "G2"
    assert chapter(spark, chapter_record(relationships=None)).manga_id is None


def test_chapter_offset_times_are_converted(spark):
    row = chapter(spark, chapter_record(attributes={"publishAt": "2024-01-01T09:00:00+09:00"}))
    assert row.published_at.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0)


def test_blank_pages_is_an_error(spark):
    with pytest.raises(Exception):
        chapter(spark, chapter_record(attributes={"pages": ""}))


def test_statistics_rounding_and_null_comments(spark):
    payload = json.dumps({"rating": {"average": 8.125, "bayesian": None, "distribution": {"1": 2}},
                          "follows": 5, "comments": None})
    rows = spark.createDataFrame([("m-1", payload, T0)], schemas.RAW_STATISTICS)
    row = staging.stage_statistics(rows).first()
    assert str(row.rating_average) == "8.13" and row.rating_bayesian is None
    assert row.comments_count is None and row.follows == 5 and row.rating_distribution == {"1": 2}


def test_follow_title_fallback(spark):
    cases = [({"en": "E", "ja-ro": "R"}, "E"), ({"ja-ro": "Berserk", "ja": "J"}, "Berserk"),
             ({"ja": "J"}, "J"), ({}, "Unknown"), (None, "Unknown"), ({"en": "", "ja-ro": "B"}, "B"),
             ({"zh": "Z", "ja": "J"}, "Z")]
    df = spark.createDataFrame([(json.dumps(t) if t is not None else None,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(display_title(F.from_json("t", "map<string,string>"))).collect()]
    assert got == [want for _, want in cases]


def test_ratings_not_an_object_gives_nothing(spark):
    df = spark.createDataFrame([(T0, 0, '{"result":"ok","ratings":[]}'),
                                (T0, 1, '{"result":"ok","ratings":{"m-1":{"rating":7,"createdAt":""}}}')],
                               schemas.RATING_RESPONSES)
    rows = unpack_ratings(df).collect()
    assert [(r.manga_id, r.rating, r.rated_at) for r in rows] == [("m-1", 7, None)]


def test_pages_without_data_are_rejected(spark):
    pages = spark.createDataFrame([
        (T0, T0, 0, T0, '{"result":"error"}'),
        (T0, T0, 100, T0, '{"data":[]}'),
        (T0, T0, 200, T0, '{"data":[{"id":"a"},{"x":1}]}'),
    ], schemas.TITLE_PAGES)
    assert rejected_pages(pages).count() == 1
    rows = unpack_pages(pages).orderBy("position").collect()
    assert [(r.position, r.record_id) for r in rows] == [(0, "a"), (1, None)]


def chapters_table(spark, rows):
    cols = schemas.STAGED_CHAPTERS.fieldNames()
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schemas.STAGED_CHAPTERS)


def test_availability_null_handling_and_order(spark):
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)
    table = chapters_table(spark, [
        {"chapter_id": "a", "manga_id": "m", "is_unavailable": False, "published_at": t1},
        {"chapter_id": "b", "manga_id": "m", "is_unavailable": None, "published_at": t2},
        {"chapter_id": "c", "manga_id": "m", "is_unavailable": False, "published_at": None},
        {"chapter_id": "d", "manga_id": "m", "is_unavailable": True, "published_at": t2},
    ])
    recent = [r.chapter_id for r in catalog.recent_chapters(table).collect()]
    assert recent == ["c", "a"]
    oldest = [r.chapter_id for r in catalog.manga_chapters(table, "m").collect()]
    assert oldest == ["a", "b", "d", "c"]
    assert catalog.manga_chapters_total(table, "unknown").first().total == 0


def test_page_arguments_are_checked(spark):
    table = chapters_table(spark, [])
    for bad in [(0, 0), (101, 0), (10, -1)]:
        with pytest.raises(ValueError):
            catalog.recent_chapters(table, *bad)


def test_pages_concatenate_to_the_full_order(spark):
    rows = [{"chapter_id": f"c{i:02d}", "manga_id": "m", "is_unavailable": False,
             "published_at": None if i % 5 == 0 else dt.datetime(2024, 1, 1 + i % 3, tzinfo=UTC)} for i in range(23)]
    table = chapters_table(spark, rows)
    pages = []
    for offset in range(0, 23, 7):
        pages += [(r.position, r.chapter_id) for r in catalog.recent_chapters(table, 7, offset).collect()]
    full = table.orderBy(*catalog.newest_first()).collect()
    assert pages == [(i + 1, r.chapter_id) for i, r in enumerate(full)]


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [("c1", "m", dt.datetime(2026, 12, d, tzinfo=UTC), f"v{d}") for d in (1, 2, 3)]
    empty = spark.createDataFrame([], schemas.RAW_CHAPTERS)
    whole = upsert_newest(empty, spark.createDataFrame(rows, schemas.RAW_CHAPTERS), ["chapter_id"], ["pulled_at"])
    late = upsert_newest(
        upsert_newest(empty, spark.createDataFrame(rows[2:], schemas.RAW_CHAPTERS), ["chapter_id"], ["pulled_at"]),
        spark.createDataFrame(rows[:2], schemas.RAW_CHAPTERS), ["chapter_id"], ["pulled_at"])
    again = upsert_newest(whole, spark.createDataFrame(rows, schemas.RAW_CHAPTERS), ["chapter_id"], ["pulled_at"])
    assert whole.collect() == late.collect() == again.collect()
    assert whole.first().payload == "v3"


def test_upsert_keep_with_empty_insert_column(spark):
    target = spark.createDataFrame([], schemas.FOLLOWS)
    batch = spark.createDataFrame([("a", "A", NOW, 1, NOW)], schemas.FOLLOWS)
    out = upsert_keep(target, batch, ["manga_id"], {"followed_at": F.col("b.followed_at")}).first()
    assert out.followed_at.replace(tzinfo=UTC) == NOW


def test_schema_drift_is_refused(spark):
    staged = spark.createDataFrame([], schemas.STAGED_CHAPTERS)
    assert_same_schema(staged.schema, staged.schema)
    with pytest.raises(SchemaDriftError):
        assert_same_schema(staged.schema, staged.withColumn("pages", F.col("pages").cast("string")).schema)
    with pytest.raises(SchemaDriftError):
        assert_same_schema(staged.schema, staged.drop("title").schema)


def test_empty_backfill_is_refused_and_target_untouched(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir)
    store = CursorStore(warehouse)
    rows = spark.createDataFrame([("c1", "m", T0, "{}")], schemas.RAW_CHAPTERS)
    raw.load_chapters(warehouse, rows, store, NOW)
    with pytest.raises(raw.LoadRejected):
        raw.load_chapters(warehouse, rows.limit(0), store, NOW, execution_type="backfill")
    with pytest.raises(raw.LoadRejected):
        raw.load_chapters(warehouse, rows, store, NOW, execution_type="nightly")
    assert warehouse.read("raw_chapters").count() == 1


def test_resolve_since_order_of_preference(spark):
    cursors = spark.createDataFrame([("load_chapters", T0, None)], schemas.CURSORS)
    assert resolve_since(spark, cursors, "load_chapters", "2024-05-01T02:00:00+02:00").first().since.replace(
        tzinfo=UTC) == dt.datetime(2024, 5, 1, 0, tzinfo=UTC)
    assert resolve_since(spark, cursors, "load_chapters").first().origin == "cursor"
    row = resolve_since(spark, cursors, "Load_Chapters").first()
    assert row.origin == "default" and row.since.replace(tzinfo=UTC) == dt.datetime(2018, 1, 1, tzinfo=UTC)


def test_cursor_lookup_binds_quotes_safely(spark):
    from panelstack.plans.cursors import lookup_cursor
    cursors = spark.createDataFrame([("x' OR '1'='1", T0, None), ("load", T0, None)], schemas.CURSORS)
    assert lookup_cursor(spark, cursors, "x' OR '1'='1").count() == 1
    assert lookup_cursor(spark, cursors, "nope' OR '1'='1").count() == 0


def test_load_guard_stops_before_writing(spark, scratch_dir):
    from panelstack.plans.quality import LoadGuardError, guard, require_columns

    empty_follows = spark.createDataFrame([], "synced_at timestamp, page_offset int, body string")
    no_payload = spark.createDataFrame([("c", None, T0)], "chapter_id string, manga_id string, pulled_at timestamp")
    report = {r.table_name: r for r in require_columns(
        {"follow_pages": empty_follows, "chapter_pulls": no_payload}).collect()}
    assert report["follow_pages"].ok is False and report["follow_pages"].missing == []
    assert report["chapter_pulls"].missing == ["payload"] and report["chapter_pulls"].ok is False
    with pytest.raises(LoadGuardError):
        guard(require_columns({"chapter_pulls": no_payload}))


def test_sql_runner_binds_parameters(spark, scratch_dir):
    from panelstack.sources.remote import read_sql, read_sql_file

    cursors = spark.createDataFrame([("a", T0, None), ("b", NOW, None)], schemas.CURSORS)
    text = "SELECT pipeline_name FROM cursors WHERE last_pulled_at > :since"
    assert [r[0] for r in read_sql(spark, text, {"cursors": cursors}, {"since": T0}).collect()] == ["b"]
    path = f"{scratch_dir}/lookup.sql"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("SELECT count(*) FROM cursors WHERE pipeline_name = :name")
    assert read_sql_file(spark, path, {"cursors": cursors}, {"name": "a' OR 'x'='x"}).first()[0] == 0
