"""Reports on small tables made up for the tests, with their rows written out."""

import datetime as dt
import json
from decimal import Decimal

from panelstack import schemas
from panelstack.plans import core, insights, logs, quality, refresh, windows

NOW = dt.datetime(2026, 12, 31)


def ago(**time) -> dt.datetime:
    return NOW - dt.timedelta(**time)


def build(spark, schema, rows):
    """A table from rows that name only the columns that matter."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def values(df):
    return [tuple(row) for row in df.collect()]


def requests(spark):
    rows = [
        ("r1", ago(hours=1), "/manga", 200), ("r2", ago(hours=2), "/manga", 404), ("r2", ago(hours=2), "/manga", 404),
        ("r3", ago(hours=3), "/chapters", 500), ("r4", ago(hours=24), "/chapters", 200), ("r5", ago(hours=30), "/health", 399),
        ("r6", ago(hours=4), None, None),
    ]
    table = build(spark, schemas.REQUEST_LOG, [dict(zip(["request_id", "ts", "path", "status_code"], row)) for row in rows])
    return logs.audit_rows(table)


def test_volume_counts_the_hours_before_now_without_their_first_instant(spark):
    assert values(logs.request_volume(requests(spark), NOW)) == [("/manga", 3), (None, 1), ("/chapters", 1)]


def test_errors_are_answers_from_400(spark):
    assert values(logs.error_rate(requests(spark))) == [
        ("/manga", 2, 3, Decimal("66.7")), ("/chapters", 1, 2, Decimal("50.0")), (None, 0, 1, Decimal("0.0")), ("/health", 0, 1, Decimal("0.0"))]


def test_a_trace_keeps_repeated_rows(spark):
    audit = requests(spark)
    assert logs.most_repeated_request(audit) == "r2"
    assert [(row.request_id, row.status_code) for row in logs.trace_request(audit, "r2").collect()] == [("r2", 404)] * 2
    assert logs.trace_request(audit, "r' OR '1'='1").isEmpty()


def statements(spark):
    rows = [
        ("SELECT a", 10.005, 1, 90, 10), ("SELECT a", 20.0, 2, 0, 0), ("SELECT b", 30.5, 5, 0, 0),
        ("SELECT * FROM pg_stat_statements", 900.0, 1, 1, 200), ("SELECT c", 30.5, None, 1, 2),
    ]
    names = ["query", "exec_time", "rows", "shared_blks_hit", "shared_blks_read"]
    return build(spark, schemas.STATEMENT_LOG, [dict(zip(names, row)) for row in rows])


def test_top_statements_leave_out_the_monitoring_query(spark):
    b, c = [("SELECT b", 1, Decimal("30.50"), Decimal("30.50"), 5), ("SELECT c", 1, Decimal("30.50"), Decimal("30.50"), None)]
    assert values(logs.top_statements(statements(spark))) == [b, c, ("SELECT a", 2, Decimal("30.01"), Decimal("15.00"), 3)]
    assert values(logs.top_statements(statements(spark), 1)) == [b]


def test_hit_ratio_of_a_statement_without_blocks_is_unknown(spark):
    assert values(logs.block_hit_ratio(statements(spark))) == [
        ("SELECT * FROM pg_stat_statements", 1, 1, 200, Decimal("0.5")), ("SELECT a", 2, 90, 10, Decimal("90.0")),
        ("SELECT c", 1, 1, 2, Decimal("33.3")), ("SELECT b", 1, 0, 0, None)]


def test_chapters_landed_more_than_once(spark):
    pulls = [("a", ago(days=3), "{}"), ("a", ago(days=1), "{}"), ("a", ago(days=2), "{ }"), ("b", NOW, "{}"), ("c", NOW, None), ("c", NOW, None)]
    table = build(spark, schemas.CHAPTER_PULLS, [dict(zip(["chapter_id", "pulled_at", "payload"], row)) for row in pulls])
    assert sorted(values(quality.duplicate_keys(table))) == [("a", 3, 2, ago(days=3), ago(days=1)), ("c", 2, 0, NOW, NOW)]


def chapters(spark, *rows):
    names = ["chapter_id", "manga_id", "chapter_number", "scanlation_group", "published_at", "is_unavailable"]
    return build(spark, schemas.STAGED_CHAPTERS, [dict(zip(names, row)) for row in rows])


def titles(spark, *rows):
    return build(spark, schemas.STAGED_MANGA, [dict(zip(["manga_id", "title", "status", "tags"], row)) for row in rows])


def test_chapters_without_a_loaded_title(spark):
    found = quality.orphan_chapters(chapters(spark, ("a", "m"), ("b", "x"), ("c", None)), titles(spark, ("m",), ("m",), (None,)))
    assert sorted(values(found)) == [("b", "x", "parent_not_loaded"), ("c", None, "no_parent")]


def test_every_rule_counts_its_failures(spark):
    rules = [quality.nn("manga_id"), quality.nn("title", "warn"), quality.uq("manga_id"), quality.accepted("status", quality.STATUSES, "warn")]
    table = titles(spark, ("a", "A", "ongoing"), ("a", None, "paused"), ("b", None, "paused"), (None, "N", None), (None, "N", "Ongoing"))
    assert sorted(values(quality.run_checks({"stg_manga": table}, {"stg_manga": rules}))) == [
        ("stg_manga", "manga_id", "not_null", "error", 2, "fail"), ("stg_manga", "manga_id", "unique", "error", 1, "fail"),
        ("stg_manga", "status", "accepted_values", "warn", 2, "warn"), ("stg_manga", "title", "not_null", "warn", 2, "warn")]


def responses(spark):
    bodies = [
        (ago(days=2), json.dumps({"statistics": {"a": {}, "b": {}}})), (ago(days=2), json.dumps({"statistics": {"c": {}}})),
        (ago(days=2), json.dumps({"result": "error"})), (ago(days=1), json.dumps({"statistics": {}})), (NOW, None),
    ]
    return build(spark, schemas.STAT_RESPONSES, [dict(zip(["pulled_at", "body"], row)) for row in bodies])


def test_statistics_runs_count_failed_batches(spark):
    assert sorted(values(refresh.statistics_run_summary(responses(spark)))) == [(ago(days=2), 3, 1, 3), (ago(days=1), 1, 0, 0), (NOW, 1, 1, 0)]


def test_high_water_ignores_answers_without_statistics(spark):
    loaded = build(spark, schemas.RAW_TITLES, [{"manga_id": "a", "pulled_at": ago(days=5)}, {"manga_id": "b", "pulled_at": ago(days=4)}])
    found = refresh.high_water_marks(loaded, build(spark, schemas.CHAPTER_PULLS, []), responses(spark))
    assert values(found) == [("titles", ago(days=4)), ("chapters", None), ("statistics", ago(days=2))]


def test_records_of_a_window_begin_with_its_start(spark):
    rows = [("late", NOW, "en"), ("b", ago(days=1), "en"), ("a", ago(days=1), "en"), ("first", ago(days=7), "en"), ("other", ago(days=2), "fr")]
    created = spark.createDataFrame(rows, "chapter_id string, created_at timestamp, language string")
    expected = [(1, "first", ago(days=7)), (2, "a", ago(days=1)), (3, "b", ago(days=1))]
    assert sorted(values(windows.window_records(created, ago(days=7), NOW))) == expected
    assert sorted(values(windows.window_records(created, ago(days=7), NOW, max_records=2))) == expected[:2]


def test_reporting_table_keeps_every_staged_title(spark):
    staged = titles(spark, ("a", "A", "ongoing", ["Horror"]), ("b", "B"), ("c", "C"))
    statistics = build(spark, schemas.STAGED_STATISTICS, [
        {"manga_id": "a", "rating_average": Decimal("8.25"), "follows": 7, "pulled_at": NOW}, {"manga_id": "gone", "follows": 1}])
    mine = build(spark, schemas.FOLLOWS, [
        {"manga_id": "b", "followed_at": ago(days=9)}, {"manga_id": "a", "rating": 9, "rated_at": NOW, "followed_at": NOW}, {"manga_id": "gone"}])
    shown = ["manga_id", "title", "tags", "rating_average", "follows", "statistics_pulled_at", "user_rating", "user_followed_at", "is_followed"]
    assert sorted(values(core.build_core_manga(staged, statistics, mine).select(shown))) == [
        ("a", "A", ["Horror"], Decimal("8.25"), 7, NOW, 9, NOW, True), ("b", "B", None, None, None, None, None, ago(days=9), True),
        ("c", "C", None, None, None, None, None, None, False)]


def test_titles_per_tag(spark):
    table = titles(spark, ("a", "A", None, ["Horror", "Action"]), ("b", "B", None, ["Horror"]), ("c", "C", None, []), ("d", "D", None, None))
    assert values(insights.tag_counts(table)) == [("Horror", 2), ("Action", 1)]


def test_groups_of_the_last_month(spark):
    table = chapters(
        spark, ("1", "m", "1", "Red", NOW), ("2", "m", "2", "Red", ago(days=29)), ("3", "n", "1", "Red", ago(days=30)),
        ("4", "n", "1", None, ago(days=1)), ("5", "n", "2", "Blue", ago(days=-1)), ("6", "n", "2", "Blue", None))
    assert values(insights.group_activity(table, NOW)) == [("Red", 2, 1), (None, 1, 1)]


def test_reading_list_shows_the_latest_available_chapter(spark):
    mine = build(spark, schemas.FOLLOWS, [{"manga_id": "m", "title": "M"}, {"manga_id": "n", "title": "N"}])
    table = chapters(
        spark, ("1", "m", "1", None, ago(days=3), False), ("2", "m", "2", None, ago(days=2), False), ("3", "m", "2.5", None, ago(days=2), False),
        ("4", "m", "3", None, NOW, True), ("5", "m", "9", None, None, False), ("6", "x", "1", None, NOW, False))
    assert sorted(values(insights.reading_list(mine, table, titles(spark, ("m", "M", "hiatus"))))) == [
        ("m", "M", "hiatus", 4, "2.5", ago(days=2)), ("n", "N", None, 0, None, None)]
