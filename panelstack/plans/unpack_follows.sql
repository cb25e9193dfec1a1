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
)
SELECT synced_at, page_offset, position, manga_id, title FROM listings
