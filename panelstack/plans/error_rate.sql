SELECT path, count(*) FILTER (WHERE status_code >= 400) AS errors, count(*) AS total,
  CAST(round(CAST(count(*) FILTER (WHERE status_code >= 400) AS DECIMAL(38,10)) * 100 / count(*), 1) AS DECIMAL(5,1)) AS error_pct
FROM request_log GROUP BY path
