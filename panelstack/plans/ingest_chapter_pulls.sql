WITH latest_chapters AS (
  SELECT DISTINCT chapter_id, manga_id, pulled_at, payload FROM chapter_pulls
  QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY pulled_at DESC) = 1
)
SELECT chapter_id, manga_id, pulled_at, payload FROM latest_chapters
