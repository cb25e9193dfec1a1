"""Declared schemas: landed inputs, JSON payloads and the tables we write.

Payloads are parsed with declared schemas, never inferred. Numeric, boolean
and time leaves are read as strings and cast afterwards, so a value of the
wrong type fails the cast instead of silently turning into NULL. Objects whose
keys matter (localised text, relationship attributes) are read as maps, since
a map can tell a key holding ``null`` from a missing key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "decimal(5,2)": DecimalType(5, 2),
    "array<string>": ArrayType(StringType()),
    "array<map<string,string>>": ArrayType(MapType(StringType(), StringType())),
    "map<string,bigint>": MapType(StringType(), LongType()),
}


def table(columns: str) -> StructType:
    """A table schema from ``"name type, name type"`` with the column types used here."""
    fields = []
    for part in columns.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, _SIMPLE[kind.strip()], True))
    return StructType(fields)

# -- landed inputs -------------------------------------------------------------
TITLE_PAGES = table(
    "window_start timestamp, window_end timestamp, page_offset int, pulled_at timestamp, body string"
)
CHAPTER_PULLS = table(
    "chapter_id string, manga_id string, pulled_at timestamp, payload string"
)
STAT_RESPONSES = table("pulled_at timestamp, batch_no bigint, body string")
FOLLOW_PAGES = table("synced_at timestamp, page_offset int, body string")
RATING_RESPONSES = table("synced_at timestamp, batch_no bigint, body string")
REQUEST_LOG = table(
    "request_id string, ts timestamp, method string, path string, query_string string, "
    "status_code int, duration_ms double, client_ip string, user_agent string"
)
STATEMENT_LOG = table(
    "logged_at timestamp, query string, exec_time double, rows bigint, "
    "shared_blks_hit bigint, shared_blks_read bigint"
)
SERVER_LOG = table("line string")
CURSORS = table(
    "pipeline_name string, last_pulled_at timestamp, updated_at timestamp"
)

# What a crawl of the title listing was answered, request by request.
SOURCE_PAGES = table(
    "crawl_no bigint, window_start timestamp, window_end timestamp, page_offset int, "
    "answered_at timestamp, body string"
)

INPUTS = {
    "source_pages": SOURCE_PAGES,
    "title_pages": TITLE_PAGES,
    "chapter_pulls": CHAPTER_PULLS,
    "stat_responses": STAT_RESPONSES,
    "follow_pages": FOLLOW_PAGES,
    "rating_responses": RATING_RESPONSES,
    "request_log": REQUEST_LOG,
    "statement_log": STATEMENT_LOG,
    "server_log": SERVER_LOG,
    "cursors": CURSORS,
}

# -- JSON payloads ----------------------------------------------------------------
# A listing page: the records stay JSON text, one per element.
PAGE_BODY = "struct<data: array<string>>"
STATISTICS_BODY = "struct<statistics: map<string, string>>"
RATINGS_BODY = "struct<ratings: map<string, string>>"

RELATIONSHIP = "struct<id: string, type: string, attributes: map<string, string>>"

MANGA_RECORD = (
    "struct<id: string, attributes: struct<"
    "title: map<string, string>, altTitles: array<map<string, string>>, "
    "description: map<string, string>, originalLanguage: string, status: string, "
    "year: string, contentRating: string, "
    "tags: array<struct<attributes: struct<name: map<string, string>>>>, "
    "createdAt: string, updatedAt: string>, "
    f"relationships: array<{RELATIONSHIP}>>"
)

CHAPTER_RECORD = (
    "struct<id: string, attributes: struct<"
    "volume: string, chapter: string, title: string, translatedLanguage: string, "
    "isUnavailable: string, pages: string, externalUrl: string, publishAt: string, "
    "readableAt: string, createdAt: string, updatedAt: string>, "
    f"relationships: array<{RELATIONSHIP}>>"
)

STATISTICS_ENTRY = (
    "struct<rating: struct<average: string, bayesian: string, "
    "distribution: map<string, bigint>>, follows: string, "
    "comments: struct<repliesCount: string>>"
)

RATING_ENTRY = "struct<rating: string, createdAt: string>"

FOLLOW_RECORD = "struct<id: string, attributes: struct<title: map<string, string>>>"

# -- tables we write ----------------------------------------------------------------
RAW_TITLES = table(
    "manga_id string, pulled_at timestamp, payload string, "
    "window_start timestamp, page_offset int, position int"
)
RAW_CHAPTERS = CHAPTER_PULLS
RAW_STATISTICS = table("manga_id string, payload string, pulled_at timestamp")
FOLLOWS = table(
    "manga_id string, title string, followed_at timestamp, rating int, rated_at timestamp"
)

STAGED_MANGA = table(
    "manga_id string, source string, title string, title_japanese string, "
    "alt_titles array<map<string,string>>, description string, original_language string, "
    "status string, year int, content_rating string, tags array<string>, "
    "authors array<string>, artists array<string>, cover_url string, "
    "created_at_source timestamp, updated_at_source timestamp, ingested_at timestamp"
)
STAGED_CHAPTERS = table(
    "chapter_id string, manga_id string, volume string, chapter_number string, title string, "
    "language string, is_unavailable boolean, pages int, scanlation_group string, "
    "published_at timestamp, readable_at timestamp, created_at_source timestamp, "
    "updated_at_source timestamp, external_url string, ingested_at timestamp"
)
STAGED_STATISTICS = table(
    "manga_id string, rating_average decimal(5,2), rating_bayesian decimal(5,2), "
    "rating_distribution map<string,bigint>, follows int, comments_count int, pulled_at timestamp"
)
AUDIT = table(
    "request_id string, ts timestamp, method string, path string, query_string string, "
    "status_code int, duration_ms double, client_ip string, user_agent string, day date"
)

# Output shapes of the catalogue queries.
MANGA_SUMMARY = [
    "manga_id", "source", "title", "status", "year", "content_rating",
    "original_language", "tags", "authors", "cover_url",
]
MANGA_DETAIL = [f.name for f in STAGED_MANGA.fields]
CHAPTER_VIEW = [
    "chapter_id", "manga_id", "volume", "chapter_number", "title", "language",
    "is_unavailable", "pages", "scanlation_group", "published_at", "readable_at",
    "external_url",
]
