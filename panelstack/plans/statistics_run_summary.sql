SELECT pulled_at, count(*) AS batches,
  count(*) FILTER (WHERE NOT coalesce(json_valid(body) AND json_type(body, '$.statistics') = 'OBJECT', false)) AS failed_batches,
  CAST(coalesce(sum(CASE WHEN json_valid(body) AND json_type(body, '$.statistics') = 'OBJECT'
                    THEN json_array_length(json_keys(body -> 'statistics')) END), 0) AS BIGINT) AS ids
FROM stat_responses GROUP BY pulled_at
