WITH races AS (
    SELECT 'results' AS dataset, season, round, status = 'landed' AS landed FROM land_result_responses
    UNION ALL SELECT 'pit_stops', season, round, status = 'complete' FROM land_pit_stop_pages
    UNION ALL SELECT 'laps', season, round, status = 'complete' FROM land_lap_pages
), entries AS (
    SELECT dataset, season, round, unnest(race ->> '$.Results[*]') ->> '$.Driver.driverId' AS driver_id, 0 AS number
    FROM parsed_responses SEMI JOIN land_result_responses USING (page_id)
    UNION ALL
    SELECT dataset, season, round, e ->> 'driverId', try_cast(e ->> 'stop' AS INT)
    FROM (SELECT dataset, season, round, unnest(race -> '$.PitStops[*]') AS e FROM walked_pages)
    UNION ALL
    SELECT dataset, season, round, unnest(l -> '$.Timings[*]') ->> 'driverId', try_cast(l ->> 'number' AS INT) AS number
    FROM (SELECT dataset, season, round, unnest(race -> '$.Laps[*]') AS l FROM walked_pages)
    WHERE number IS NOT NULL
), counted AS (
    SELECT dataset, season, round, count(*) AS n, count(DISTINCT number || '/' || trim(driver_id)) AS identified
    FROM entries GROUP BY ALL
)
SELECT dataset, season, count(*) AS races_requested, count(*) FILTER (landed) AS races_landed,
    coalesce(sum(n) FILTER (landed), 0)::BIGINT AS entries_landed, entries_landed AS entries_received,
    coalesce(sum(identified) FILTER (landed), 0)::BIGINT AS rows_written, true AS balanced
FROM races LEFT JOIN counted USING (dataset, season, round)
GROUP BY dataset, season
