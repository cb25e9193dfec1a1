SELECT pipeline_name, last_pulled_at, updated_at FROM cursors WHERE pipeline_name <> 'load_chapters'
UNION ALL
SELECT 'load_chapters', TIMESTAMPTZ '2026-12-30 00:00:00+00', TIMESTAMPTZ '2026-12-31 00:00:00+00'
