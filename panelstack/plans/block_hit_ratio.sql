SELECT query, calls, hit AS shared_blks_hit, rd AS shared_blks_read,
  CAST(CASE WHEN hit + rd = 0 THEN NULL ELSE round(CAST(hit AS DECIMAL(38,10)) * 100 / (hit + rd), 1) END AS DECIMAL(20,1)) AS cache_hit_pct
FROM (
  SELECT query, count(*) AS calls, CAST(sum(shared_blks_hit) AS BIGINT) AS hit, CAST(sum(shared_blks_read) AS BIGINT) AS rd
  FROM statement_log GROUP BY query ORDER BY rd DESC NULLS FIRST, query ASC LIMIT 10
)
