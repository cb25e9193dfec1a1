SELECT request_id, ts, method, path, nullif(query_string, '') AS query_string, status_code, duration_ms, client_ip, user_agent
FROM request_log
WHERE request_id = (SELECT request_id FROM request_log GROUP BY request_id ORDER BY count(*) DESC, request_id LIMIT 1)
