WITH runs AS (
    SELECT season, round, driver_id, stint, compound, count(DISTINCT lap_number) AS laps
    FROM race_tyre_laps WHERE stint IS NOT NULL GROUP BY ALL
)
SELECT season, round, driver_id,
    string_agg(coalesce(compound, 'nan'), ' → ' ORDER BY stint, compound NULLS LAST) AS compound_sequence,
    count(DISTINCT stint) AS stint_count, count(DISTINCT compound) AS compound_count, sum(laps)::BIGINT AS observed_laps
FROM runs
GROUP BY ALL
