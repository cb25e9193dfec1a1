WITH title_recs AS (
  SELECT p.window_start, p.page_offset, p.pulled_at,
         unnest(json_extract(p.body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(p.body, '$.data[*]'), 1) - 1 AS position
  FROM title_pages p
  WHERE CASE WHEN json_valid(p.body) THEN json_type(p.body, '$.data') END = 'ARRAY'
)
SELECT window_start, page_offset, pulled_at, CAST(position AS INTEGER) AS position, rec ->> 'id' AS record_id, CAST(rec AS VARCHAR) AS record FROM title_recs
