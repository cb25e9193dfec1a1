WITH title_recs AS (
  SELECT p.window_start, p.page_offset, p.pulled_at,
         unnest(json_extract(p.body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(p.body, '$.data[*]'), 1) - 1 AS position
  FROM title_pages p
  WHERE CASE WHEN json_valid(p.body) THEN json_type(p.body, '$.data') END = 'ARRAY'
),
latest_titles AS (
  SELECT rec ->> 'id' AS manga_id, pulled_at, rec, window_start, page_offset, position
  FROM title_recs
  WHERE rec ->> 'id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rec ->> 'id'
                             ORDER BY pulled_at DESC, window_start DESC, page_offset DESC, position DESC) = 1
),
stg_manga AS (
  SELECT
    rec ->> 'id' AS manga_id,
    'catalog' AS source,
    coalesce(rec -> 'attributes' -> 'title' ->> 'en', rec -> 'attributes' -> 'title' ->> 'ja-ro') AS title,
    rec -> 'attributes' -> 'title' ->> 'ja-ro' AS title_japanese,
    CASE WHEN json_type(rec, '$.attributes.altTitles') = 'ARRAY'
         THEN TRY_CAST(rec -> 'attributes' -> 'altTitles' AS MAP(VARCHAR, VARCHAR)[]) END AS alt_titles,
    coalesce(rec -> 'attributes' -> 'description' ->> 'en', rec -> 'attributes' -> 'description' ->> 'ja') AS description,
    rec -> 'attributes' ->> 'originalLanguage' AS original_language,
    rec -> 'attributes' ->> 'status' AS status,
    CAST(nullif(rec -> 'attributes' ->> 'year', '') AS INTEGER) AS year,
    rec -> 'attributes' ->> 'contentRating' AS content_rating,
    list_sort(list_distinct(list_transform(
      list_filter(coalesce(json_extract(rec, '$.attributes.tags[*]'), []), lambda t: json_exists(t, '$.attributes.name.en')),
      lambda t: t -> 'attributes' -> 'name' ->> 'en'))) AS tags,
    list_transform(
      list_filter(coalesce(json_extract(rec, '$.relationships[*]'), []),
                  lambda r: r ->> 'type' = 'author' AND json_exists(r, '$.attributes.name')),
      lambda r: r -> 'attributes' ->> 'name') AS authors,
    list_transform(
      list_filter(coalesce(json_extract(rec, '$.relationships[*]'), []),
                  lambda r: r ->> 'type' = 'artist' AND json_exists(r, '$.attributes.name')),
      lambda r: r -> 'attributes' ->> 'name') AS artists,
    'https://covers.example.org/covers/' || (rec ->> 'id') || '/' ||
      (list_filter(coalesce(json_extract(rec, '$.relationships[*]'), []), lambda r: r ->> 'type' = 'cover_art')[1]
        -> 'attributes' ->> 'fileName') AS cover_url,
    CAST(rec -> 'attributes' ->> 'createdAt' AS TIMESTAMPTZ) AS created_at_source,
    CAST(rec -> 'attributes' ->> 'updatedAt' AS TIMESTAMPTZ) AS updated_at_source,
    TIMESTAMPTZ '2026-12-31 00:00:00+00' AS ingested_at
  FROM latest_titles
)
SELECT manga_id, source, title, title_japanese, alt_titles, description, original_language, status, year, content_rating, tags, authors, artists, cover_url, created_at_source, updated_at_source, ingested_at FROM stg_manga WHERE manga_id = (SELECT min(manga_id) FROM stg_manga)
