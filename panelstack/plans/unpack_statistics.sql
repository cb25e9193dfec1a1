WITH stat_entries AS (
  SELECT s.pulled_at, k.key AS manga_id, k.value AS payload
  FROM stat_responses s, json_each(CASE WHEN json_valid(s.body) AND json_type(s.body, '$.statistics') = 'OBJECT'
                                        THEN s.body -> 'statistics' END) k
)
SELECT manga_id, CAST(payload AS VARCHAR) AS payload, pulled_at FROM stat_entries
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY pulled_at DESC) = 1
