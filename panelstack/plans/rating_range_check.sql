WITH follow_recs AS (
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
SELECT count(rating) AS checked, count(*) FILTER (WHERE rating < 1 OR rating > 10) AS violations FROM follows
