WITH latest_chapters AS (
  SELECT DISTINCT chapter_id, manga_id, pulled_at, payload FROM chapter_pulls
  QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY pulled_at DESC) = 1
),
stg_chapters AS (
  SELECT
    payload::JSON ->> 'id' AS chapter_id,
    list_filter(coalesce(json_extract(payload, '$.relationships[*]'), []), lambda r: r ->> 'type' = 'manga')[1] ->> 'id' AS manga_id,
    payload::JSON -> 'attributes' ->> 'volume' AS volume,
    nullif(payload::JSON -> 'attributes' ->> 'chapter', '') AS chapter_number,
    nullif(payload::JSON -> 'attributes' ->> 'title', '') AS title,
    payload::JSON -> 'attributes' ->> 'translatedLanguage' AS language,
    CAST(payload::JSON -> 'attributes' ->> 'isUnavailable' AS BOOLEAN) AS is_unavailable,
    CAST(payload::JSON -> 'attributes' ->> 'pages' AS INTEGER) AS pages,
    list_filter(coalesce(json_extract(payload, '$.relationships[*]'), []),
                lambda r: r ->> 'type' = 'scanlation_group' AND json_exists(r, '$.attributes.name'))[1]
      -> 'attributes' ->> 'name' AS scanlation_group,
    CAST(payload::JSON -> 'attributes' ->> 'publishAt' AS TIMESTAMPTZ) AS published_at,
    CAST(payload::JSON -> 'attributes' ->> 'readableAt' AS TIMESTAMPTZ) AS readable_at,
    CAST(payload::JSON -> 'attributes' ->> 'createdAt' AS TIMESTAMPTZ) AS created_at_source,
    CAST(payload::JSON -> 'attributes' ->> 'updatedAt' AS TIMESTAMPTZ) AS updated_at_source,
    nullif(payload::JSON -> 'attributes' ->> 'externalUrl', '') AS external_url,
    pulled_at AS ingested_at
  FROM latest_chapters
),
follow_recs AS (
  SELECT f.synced_at, f.page_offset,
         unnest(json_extract(f.body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(f.body, '$.data[*]'), 1) - 1 AS position
  FROM follow_pages f
  WHERE CASE WHEN json_valid(f.body) THEN json_type(f.body, '$.data') END = 'ARRAY'
),
listings AS (
  SELECT synced_at, page_offset, CAST(position AS INTEGER) AS position, rec ->> 'id' AS manga_id,
    coalesce(
      nullif(rec -> 'attributes' -> 'title' ->> 'en', ''),
      nullif(rec -> 'attributes' -> 'title' ->> 'ja-ro', ''),
      CASE WHEN json_type(rec, '$.attributes.title') = 'OBJECT' AND json_array_length(json_keys(rec -> 'attributes' -> 'title')) > 0
           THEN rec -> 'attributes' -> 'title' ->> (json_keys(rec -> 'attributes' -> 'title')[1]) END,
      'Unknown') AS title
  FROM follow_recs
),
rating_entries AS (
  SELECT r.synced_at, r.batch_no, k.key AS manga_id, k.value AS entry
  FROM rating_responses r, json_each(CASE WHEN json_valid(r.body) AND json_type(r.body, '$.ratings') = 'OBJECT'
                                          THEN r.body -> 'ratings' END) k
),
ratings AS (
  SELECT synced_at, batch_no, manga_id,
         CAST(entry ->> 'rating' AS INTEGER) AS rating,
         CAST(nullif(entry ->> 'createdAt', '') AS TIMESTAMPTZ) AS rated_at
  FROM rating_entries
),
follows AS (
  SELECT l.manga_id, l.title, l.followed_at, r.rating, r.rated_at
  FROM (
    SELECT manga_id,
           min(synced_at) AS followed_at,
           arg_max_null(title, (synced_at, page_offset, position)) AS title,
           max(synced_at) AS last_sync
    FROM listings WHERE manga_id IS NOT NULL GROUP BY manga_id
  ) l
  LEFT JOIN (
    SELECT synced_at, manga_id, arg_max_null(rating, batch_no) AS rating, arg_max_null(rated_at, batch_no) AS rated_at
    FROM ratings GROUP BY synced_at, manga_id
  ) r ON r.manga_id = l.manga_id AND r.synced_at = l.last_sync
),
title_recs AS (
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
),
new_chapters AS (
  SELECT c.*, f.title AS follow_title,
    '[Ch. ' || coalesce(c.chapter_number, 'None') || CASE WHEN c.title IS NULL THEN '' ELSE ' — ' || c.title END
      || '](https://reader.example.org/chapter/' || c.chapter_id || ')' AS line
  FROM stg_chapters c JOIN follows f ON f.manga_id = c.manga_id
  WHERE c.ingested_at > (SELECT last_pulled_at FROM cursors WHERE pipeline_name = 'notify_new_chapters')
    AND c.ingested_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
    AND NOT coalesce(c.is_unavailable, false)
),
digests AS (
  SELECT n.manga_id, count(*) AS chapter_count,
    CASE WHEN count(*) = 1 THEN 'New chapter: ' ELSE 'New chapters: ' END || coalesce(max(follow_title), 'None') AS heading,
    CASE WHEN count(*) = 1 THEN 'https://reader.example.org/chapter/' || max(chapter_id)
         ELSE 'https://reader.example.org/title/' || n.manga_id END AS url,
    string_agg(line, chr(10) ORDER BY published_at ASC NULLS LAST, chapter_id ASC) AS description
  FROM new_chapters n GROUP BY n.manga_id
),
digest_rows AS (
  SELECT d.manga_id, d.chapter_count, d.heading, d.url, d.description, m.cover_url AS thumbnail
  FROM digests d LEFT JOIN stg_manga m ON m.manga_id = d.manga_id
)
SELECT manga_id, chapter_count, heading, url, description, thumbnail FROM digest_rows
