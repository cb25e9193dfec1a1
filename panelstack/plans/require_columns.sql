SELECT 'title_pages' AS table_name, CAST([] AS VARCHAR[]) AS missing, (SELECT count(*) FROM title_pages) AS row_count, true AS ok
UNION ALL SELECT 'chapter_pulls', CAST([] AS VARCHAR[]), (SELECT count(*) FROM chapter_pulls), true
UNION ALL SELECT 'follow_pages', CAST([] AS VARCHAR[]), (SELECT count(*) FROM follow_pages), (SELECT count(*) FROM follow_pages) > 0
