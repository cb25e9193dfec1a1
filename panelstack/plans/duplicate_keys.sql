SELECT chapter_id, count(*) AS rows, count(DISTINCT payload) AS versions,
       min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM chapter_pulls GROUP BY chapter_id HAVING count(*) > 1
