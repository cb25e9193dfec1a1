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
stat_entries AS (
  SELECT s.pulled_at, k.key AS manga_id, k.value AS payload
  FROM stat_responses s, json_each(CASE WHEN json_valid(s.body) AND json_type(s.body, '$.statistics') = 'OBJECT'
                                        THEN s.body -> 'statistics' END) k
),
latest_stats AS (
  SELECT manga_id, payload, pulled_at FROM stat_entries
  QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY pulled_at DESC) = 1
),
stg_stats AS (
  SELECT manga_id,
    CAST(nullif(payload -> 'rating' ->> 'average', '') AS DECIMAL(5,2)) AS rating_average,
    CAST(nullif(payload -> 'rating' ->> 'bayesian', '') AS DECIMAL(5,2)) AS rating_bayesian,
    CASE WHEN json_type(payload, '$.rating.distribution') = 'OBJECT'
         THEN CAST(payload -> 'rating' -> 'distribution' AS MAP(VARCHAR, BIGINT)) END AS rating_distribution,
    CAST(nullif(payload ->> 'follows', '') AS INTEGER) AS follows,
    CAST(nullif(payload -> 'comments' ->> 'repliesCount', '') AS INTEGER) AS comments_count,
    pulled_at
  FROM latest_stats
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
)
SELECT
  m.manga_id, m.source, m.title, m.title_japanese, m.description, m.original_language, m.status, m.year,
  m.content_rating, m.tags, m.authors, m.artists, m.cover_url, m.created_at_source, m.updated_at_source,
  m.ingested_at, s.rating_average, s.rating_bayesian, s.rating_distribution, s.follows, s.comments_count,
  s.pulled_at AS statistics_pulled_at, f.rating AS user_rating, f.rated_at AS user_rated_at,
  f.followed_at AS user_followed_at, f.manga_id IS NOT NULL AS is_followed
FROM stg_manga m
LEFT JOIN stg_stats s ON s.manga_id = m.manga_id
LEFT JOIN follows f ON f.manga_id = m.manga_id
