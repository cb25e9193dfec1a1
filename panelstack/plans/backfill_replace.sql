WITH batch AS (
  SELECT DISTINCT chapter_id, manga_id, pulled_at, payload FROM chapter_pulls
  WHERE pulled_at <= TIMESTAMPTZ '2026-12-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY pulled_at DESC) = 1
)
SELECT chapter_id, manga_id, pulled_at, payload FROM batch
