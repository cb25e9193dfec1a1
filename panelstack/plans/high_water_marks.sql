WITH title_recs AS (
  SELECT p.window_start, p.page_offset, p.pulled_at,
         unnest(json_extract(p.body, '$.data[*]')) AS rec,
         generate_subscripts(json_extract(p.body, '$.data[*]'), 1) - 1 AS position
  FROM title_pages p
  WHERE CASE WHEN json_valid(p.body) THEN json_type(p.body, '$.data') END = 'ARRAY'
),
stat_entries AS (
  SELECT s.pulled_at, k.key AS manga_id, k.value AS payload
  FROM stat_responses s, json_each(CASE WHEN json_valid(s.body) AND json_type(s.body, '$.statistics') = 'OBJECT'
                                        THEN s.body -> 'statistics' END) k
)
SELECT 'titles' AS table_name, (SELECT max(pulled_at) FROM title_recs WHERE rec ->> 'id' IS NOT NULL) AS high_water
UNION ALL SELECT 'chapters', (SELECT max(pulled_at) FROM chapter_pulls)
UNION ALL SELECT 'statistics', (SELECT max(pulled_at) FROM stat_entries)
