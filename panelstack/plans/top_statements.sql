SELECT query, calls, CAST(round(total, 2) AS DECIMAL(20,2)) AS total_ms, CAST(round(mean, 2) AS DECIMAL(20,2)) AS mean_ms, rows
FROM (
  SELECT query, count(*) AS calls, sum(CAST(exec_time AS DECIMAL(38,10))) AS total,
         avg(CAST(exec_time AS DECIMAL(38,10))) AS mean, CAST(sum(rows) AS BIGINT) AS rows
  FROM statement_log WHERE query NOT LIKE '%pg_stat_statements%' GROUP BY query
  ORDER BY total DESC NULLS FIRST, query ASC LIMIT 10
)
