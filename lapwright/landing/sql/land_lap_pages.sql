WITH laps AS (
    SELECT season, round, json_array_length(l, '$.Timings') AS n,
        try_cast(regexp_extract(trim(l ->> 'number'), '^(\d+)(\.0+)?$', 1) AS INT) AS lap
    FROM (SELECT season, round, unnest(race -> '$.Laps[*]') AS l FROM walked_pages WHERE dataset = 'laps')
), races AS (
    SELECT season, round, ending, lacking, max_laps AS expected_laps, count(DISTINCT lap) AS laps_found,
        coalesce(sum(n) FILTER (lap IS NOT NULL), 0)::BIGINT AS timings,
        max_laps - count(DISTINCT lap) FILTER (lap BETWEEN 1 AND max_laps) AS missing_laps
    FROM walk_endings LEFT JOIN land_result_responses USING (season, round) LEFT JOIN laps USING (season, round)
    WHERE dataset = 'laps'
    GROUP BY 1, 2, 3, 4, 5
)
SELECT season, round,
    CASE
        WHEN present THEN 'already_landed'
        WHEN expected_laps IS NULL THEN 'no_results'
        WHEN ending != 'finished' THEN ending
        WHEN missing_laps = 0 AND laps_found = expected_laps THEN 'complete'
        ELSE 'incomplete'
    END AS status,
    laps_found, timings, expected_laps, missing_laps, if(status = 'interrupted', lacking, NULL) AS next_offset
FROM races
LEFT JOIN (SELECT DISTINCT season, round, true AS present FROM bronze_documents WHERE dataset = 'laps')
    USING (season, round)
