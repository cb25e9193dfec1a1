SELECT path,
  CAST(round(CAST(quantile_cont(CAST(duration_ms AS DECIMAL(38,10)), 0.50) AS DECIMAL(38,10)), 1) AS DECIMAL(20,1)) AS p50_ms,
  CAST(round(CAST(quantile_cont(CAST(duration_ms AS DECIMAL(38,10)), 0.95) AS DECIMAL(38,10)), 1) AS DECIMAL(20,1)) AS p95_ms,
  CAST(round(CAST(quantile_cont(CAST(duration_ms AS DECIMAL(38,10)), 0.99) AS DECIMAL(38,10)), 1) AS DECIMAL(20,1)) AS p99_ms,
  count(*) AS calls
FROM request_log GROUP BY path
