WITH parsed AS (
  SELECT
    CAST(strptime(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) UTC', 1) || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS log_time,
    CAST(regexp_extract(line, '^\S+ \S+ UTC \[(\d+)\]', 1) AS INTEGER) AS pid,
    regexp_extract(line, ' user=(\S*) db=', 1) AS db_user,
    regexp_extract(line, ' db=(\S*) app=', 1) AS db_name,
    regexp_extract(line, ' app=(\S*) client=', 1) AS app,
    regexp_extract(line, ' client=(\S*) [A-Z]+:  ', 1) AS client,
    regexp_extract(line, ' client=\S* ([A-Z]+):  ', 1) AS level,
    regexp_extract(line, ' client=\S* [A-Z]+:  (.*)$', 1) AS message
  FROM server_log
  WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC \[\d+\] user=\S* db=\S* app=\S* client=\S* [A-Z]+:  .*$')
),
entries AS (
  SELECT log_time, pid, db_user, db_name, app, client, level,
    CAST(nullif(regexp_extract(message, 'duration: ([0-9]+(\.[0-9]+)?) ms', 1), '') AS DOUBLE) AS duration_ms,
    CASE WHEN strpos(message, 'statement: ') > 0 THEN substr(message, strpos(message, 'statement: ') + 11) END AS statement
  FROM parsed
)
SELECT * FROM entries WHERE app = 'dbt'
