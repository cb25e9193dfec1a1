WITH stat_entries AS (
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
)
SELECT * FROM stg_stats
