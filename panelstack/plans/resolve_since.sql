SELECT coalesce(max(last_pulled_at), TIMESTAMPTZ '2018-01-01 00:00:00+00') AS since,
       CASE WHEN count(*) > 0 THEN 'cursor' ELSE 'default' END AS origin
FROM cursors WHERE pipeline_name = 'load_chapters'
