SELECT pipeline_name, last_pulled_at FROM cursors WHERE pipeline_name = 'load_chapters'
