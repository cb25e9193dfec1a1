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
)
SELECT manga_id, pulled_at, CAST(rec AS VARCHAR) AS payload FROM latest_titles
