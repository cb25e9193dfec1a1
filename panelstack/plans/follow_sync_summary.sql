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
)
, syncs AS (
  SELECT synced_at FROM follow_pages UNION SELECT synced_at FROM rating_responses
), counted AS (
  SELECT l.synced_at, count(*) AS follows,
         count(*) FILTER (WHERE l.manga_id IN (SELECT r.manga_id FROM ratings r WHERE r.synced_at = l.synced_at)) AS rated
  FROM listings l GROUP BY l.synced_at
)
SELECT s.synced_at, coalesce(c.follows, 0) AS follows, coalesce(c.rated, 0) AS rated
FROM syncs s LEFT JOIN counted c ON c.synced_at = s.synced_at
