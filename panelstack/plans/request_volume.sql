SELECT path, count(*) AS requests FROM request_log
WHERE ts > TIMESTAMPTZ '2026-12-31 00:00:00+00' - INTERVAL 24 HOURS GROUP BY path
