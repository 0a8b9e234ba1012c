WITH latest AS (
    SELECT season, round, page_id, race ->> '$.Results[*].laps' AS laps,
        coalesce(json_array_length(race, '$.Results'), 0)::BIGINT AS results
    FROM parsed_responses
    WHERE dataset = 'results' AND page_offset = 0 AND race IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, round ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT season, round, if(page_id IS NULL, 'no_data', 'landed') AS status, page_id, results,
    list_max([try_cast(regexp_extract(trim(n), '^(\d+)(\.0+)?$', 1) AS INT) FOR n IN laps]) AS max_laps
FROM (SELECT DISTINCT season, round FROM api_pages WHERE dataset = 'results') LEFT JOIN latest USING (season, round)
