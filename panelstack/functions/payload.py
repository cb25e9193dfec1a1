"""Column helpers for JSON payloads: localised text, relationships, tags.

All of these are built-in expressions (higher-order functions over arrays and
maps), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column) -> Column:
    """``''`` becomes NULL; every other value, NULL included, is kept."""
    return F.nullif(col, F.lit(""))


def localized(text_map: Column, *languages: str) -> Column:
    """The first language whose key holds a non-NULL value; ``''`` counts as a value."""
    return F.coalesce(*[text_map.getItem(lang) for lang in languages])


def display_title(text_map: Column) -> Column:
    """Title shown for a followed record.

    Non-empty ``en``, else non-empty ``ja-ro``, else the first value of the
    map in document order (even an empty one), else ``'Unknown'`` when the map
    is missing or empty.
    """
    return F.coalesce(
        blank_to_null(text_map.getItem("en")),
        blank_to_null(text_map.getItem("ja-ro")),
        F.when(F.size(text_map) > 0, F.get(F.map_values(text_map), 0)),
        F.lit("Unknown"),
    )


def _relationships(rels: Column) -> Column:
    return F.coalesce(rels, F.array())


def first_related_id(rels: Column, rel_type: str) -> Column:
    """Id of the first relationship of ``rel_type``, or NULL when there is none."""
    first = F.get(F.filter(_relationships(rels), lambda r: r["type"] == rel_type), 0)
    return first["id"]


def first_related_name(rels: Column, rel_type: str) -> Column:
    """Name from the first relationship of ``rel_type`` whose attributes have a name key."""
    named = F.filter(
        _relationships(rels),
        lambda r: (r["type"] == rel_type) & F.map_contains_key(r["attributes"], "name"),
    )
    return F.get(named, 0)["attributes"].getItem("name")


def related_names(rels: Column, rel_type: str) -> Column:
    """Names of every ``rel_type`` relationship that has a name key, in order.

    Repeats and NULL names are kept; no relationship gives ``[]``.
    """
    named = F.filter(
        _relationships(rels),
        lambda r: (r["type"] == rel_type) & F.map_contains_key(r["attributes"], "name"),
    )
    return F.transform(named, lambda r: r["attributes"].getItem("name"))


def tag_names(tags: Column) -> Column:
    """Distinct English tag names sorted by code point; ``[]`` when none."""
    with_en = F.filter(
        F.coalesce(tags, F.array()),
        lambda t: F.map_contains_key(t["attributes"]["name"], "en"),
    )
    return F.array_sort(F.array_distinct(F.transform(with_en, lambda t: t["attributes"]["name"].getItem("en"))))


def cover_url(manga_id: Column, rels: Column, base: str) -> Column:
    """``{base}/{id}/{fileName}`` of the first cover; NULL when it has no file name."""
    first = F.get(F.filter(_relationships(rels), lambda r: r["type"] == "cover_art"), 0)
    return F.concat(F.lit(base.rstrip("/") + "/"), manga_id, F.lit("/"), first["attributes"].getItem("fileName"))


def matching_tags(tags: Column, wanted: list[str]) -> Column:
    """The row's tags that are wanted, in the row's own order."""
    wanted_arr = F.array(*[F.lit(t) for t in wanted]) if wanted else F.array().cast("array<string>")
    return F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: F.array_contains(wanted_arr, t))


def to_instant(text: Column) -> Column:
    """ISO 8601 text with an offset (or ``Z``) to a timestamp; NULL stays NULL."""
    return text.cast("timestamp")
