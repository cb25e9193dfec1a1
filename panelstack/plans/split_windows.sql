WITH RECURSIVE latest_chapters AS (
  SELECT DISTINCT chapter_id, manga_id, pulled_at, payload FROM chapter_pulls
  QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY pulled_at DESC) = 1
),
stg_chapters AS (
  SELECT
    payload::JSON ->> 'id' AS chapter_id,
    list_filter(coalesce(json_extract(payload, '$.relationships[*]'), []), lambda r: r ->> 'type' = 'manga')[1] ->> 'id' AS manga_id,
    payload::JSON -> 'attributes' ->> 'volume' AS volume,
    nullif(payload::JSON -> 'attributes' ->> 'chapter', '') AS chapter_number,
    nullif(payload::JSON -> 'attributes' ->> 'title', '') AS title,
    payload::JSON -> 'attributes' ->> 'translatedLanguage' AS language,
    CAST(payload::JSON -> 'attributes' ->> 'isUnavailable' AS BOOLEAN) AS is_unavailable,
    CAST(payload::JSON -> 'attributes' ->> 'pages' AS INTEGER) AS pages,
    list_filter(coalesce(json_extract(payload, '$.relationships[*]'), []),
                lambda r: r ->> 'type' = 'scanlation_group' AND json_exists(r, '$.attributes.name'))[1]
      -> 'attributes' ->> 'name' AS scanlation_group,
    CAST(payload::JSON -> 'attributes' ->> 'publishAt' AS TIMESTAMPTZ) AS published_at,
    CAST(payload::JSON -> 'attributes' ->> 'readableAt' AS TIMESTAMPTZ) AS readable_at,
    CAST(payload::JSON -> 'attributes' ->> 'createdAt' AS TIMESTAMPTZ) AS created_at_source,
    CAST(payload::JSON -> 'attributes' ->> 'updatedAt' AS TIMESTAMPTZ) AS updated_at_source,
    nullif(payload::JSON -> 'attributes' ->> 'externalUrl', '') AS external_url,
    TIMESTAMPTZ '2026-12-31 00:00:00+00' AS ingested_at
  FROM latest_chapters
)
,
bounds AS (
  SELECT epoch_us(TIMESTAMPTZ '2018-01-01 00:00:00+00') AS s, epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') AS e,
         CAST(7 AS BIGINT) * 86400000000 AS step, 10000 AS cap
),
recs AS (
  SELECT epoch_us(created_at_source) AS t FROM stg_chapters, bounds
  WHERE created_at_source IS NOT NULL AND epoch_us(created_at_source) >= s AND epoch_us(created_at_source) < e
),
tops AS (
  SELECT s + i * step AS a, least(s + (i + 1) * step, e) AS b
  FROM bounds, range(0, CAST(ceil((e - s) / step) AS BIGINT)) r(i)
),
tree(a, b, n) AS (
  SELECT a, b, (SELECT count(*) FROM recs WHERE t >= a AND t < b) FROM tops
  UNION ALL
  SELECT h.a, h.b, (SELECT count(*) FROM recs WHERE t >= h.a AND t < h.b)
  FROM tree,
       LATERAL (SELECT tree.a AS a, tree.a + (tree.b - tree.a) // 2 AS b
                UNION ALL SELECT tree.a + (tree.b - tree.a) // 2, tree.b) h
  WHERE tree.n >= (SELECT cap FROM bounds)
)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(a) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(b) AS window_end,
       n AS records
FROM tree WHERE n < (SELECT cap FROM bounds)
