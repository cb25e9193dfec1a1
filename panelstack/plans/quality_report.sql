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
latest_chapters AS (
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
    TIMESTAMPTZ '2026-12-31 00:00:00+00' AS ingested_at
  FROM latest_chapters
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
),
core AS (
  SELECT m.manga_id, m.title, f.manga_id IS NOT NULL AS is_followed
  FROM stg_manga m LEFT JOIN follows f ON f.manga_id = m.manga_id
),
q_titles AS (SELECT manga_id, pulled_at, CAST(rec AS VARCHAR) AS payload FROM latest_titles)
, checks AS (
  SELECT 'manga_responses' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM q_titles WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'manga_responses' AS table_name, 'payload' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM q_titles WHERE payload IS NULL) AS failures
  UNION ALL
  SELECT 'manga_responses' AS table_name, 'pulled_at' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM q_titles WHERE pulled_at IS NULL) AS failures
  UNION ALL
  SELECT 'manga_responses' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM q_titles WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'chapter_responses' AS table_name, 'chapter_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_chapters WHERE chapter_id IS NULL) AS failures
  UNION ALL
  SELECT 'chapter_responses' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM latest_chapters WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'chapter_responses' AS table_name, 'payload' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_chapters WHERE payload IS NULL) AS failures
  UNION ALL
  SELECT 'chapter_responses' AS table_name, 'pulled_at' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_chapters WHERE pulled_at IS NULL) AS failures
  UNION ALL
  SELECT 'chapter_responses' AS table_name, 'chapter_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT chapter_id FROM latest_chapters WHERE chapter_id IS NOT NULL GROUP BY chapter_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'manga_statistics' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_stats WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'manga_statistics' AS table_name, 'payload' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_stats WHERE payload IS NULL) AS failures
  UNION ALL
  SELECT 'manga_statistics' AS table_name, 'pulled_at' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM latest_stats WHERE pulled_at IS NULL) AS failures
  UNION ALL
  SELECT 'manga_statistics' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM latest_stats WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'user_follows' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM follows WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'user_follows' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM follows WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_manga WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'source' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_manga WHERE source IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'title' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM stg_manga WHERE title IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'original_language' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM stg_manga WHERE original_language IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'cover_url' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM stg_manga WHERE cover_url IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM stg_manga WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'source' AS column_name, 'accepted_values' AS rule, 'error' AS severity, (SELECT count(DISTINCT source) FROM stg_manga WHERE source IS NOT NULL AND source NOT IN ('catalog')) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'status' AS column_name, 'accepted_values' AS rule, 'warn' AS severity, (SELECT count(DISTINCT status) FROM stg_manga WHERE status IS NOT NULL AND status NOT IN ('ongoing','completed','hiatus','cancelled')) AS failures
  UNION ALL
  SELECT 'stg_manga' AS table_name, 'content_rating' AS column_name, 'accepted_values' AS rule, 'warn' AS severity, (SELECT count(DISTINCT content_rating) FROM stg_manga WHERE content_rating IS NOT NULL AND content_rating NOT IN ('safe','suggestive','erotica','pornographic')) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'chapter_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_chapters WHERE chapter_id IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM stg_chapters WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'language' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_chapters WHERE language IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'published_at' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM stg_chapters WHERE published_at IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'is_unavailable' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_chapters WHERE is_unavailable IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'ingested_at' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_chapters WHERE ingested_at IS NULL) AS failures
  UNION ALL
  SELECT 'stg_chapters' AS table_name, 'chapter_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT chapter_id FROM stg_chapters WHERE chapter_id IS NOT NULL GROUP BY chapter_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'stg_manga_statistics' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_stats WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga_statistics' AS table_name, 'pulled_at' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM stg_stats WHERE pulled_at IS NULL) AS failures
  UNION ALL
  SELECT 'stg_manga_statistics' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM stg_stats WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'manga' AS table_name, 'manga_id' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM core WHERE manga_id IS NULL) AS failures
  UNION ALL
  SELECT 'manga' AS table_name, 'title' AS column_name, 'not_null' AS rule, 'warn' AS severity, (SELECT count(*) FROM core WHERE title IS NULL) AS failures
  UNION ALL
  SELECT 'manga' AS table_name, 'is_followed' AS column_name, 'not_null' AS rule, 'error' AS severity, (SELECT count(*) FROM core WHERE is_followed IS NULL) AS failures
  UNION ALL
  SELECT 'manga' AS table_name, 'manga_id' AS column_name, 'unique' AS rule, 'error' AS severity, (SELECT count(*) FROM (SELECT manga_id FROM core WHERE manga_id IS NOT NULL GROUP BY manga_id HAVING count(*) > 1)) AS failures
)
SELECT table_name, column_name, rule, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
