WITH latest_chapters AS (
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
SELECT scanlation_group, count(*) AS chapters, count(DISTINCT manga_id) AS titles
FROM stg_chapters
WHERE published_at > TIMESTAMPTZ '2026-12-31 00:00:00+00' - INTERVAL 30 DAYS AND published_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
GROUP BY scanlation_group
