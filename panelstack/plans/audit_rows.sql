SELECT request_id, ts, method, path, nullif(query_string, '') AS query_string, status_code, duration_ms,
       client_ip, user_agent, CAST(timezone('UTC', ts) AS DATE) AS day
FROM request_log
