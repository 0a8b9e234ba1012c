WITH lost AS (
    SELECT 'results_calendar' AS relationship, (SELECT count(*) FROM race_results) AS source_rows,
        count(*) AS orphan_rows, count(DISTINCT (season, round)) AS orphan_keys
    FROM race_results ANTI JOIN race_calendar USING (season, round)
    UNION ALL
    SELECT 'laps_results', (SELECT count(*) FROM lap_times), count(*), count(DISTINCT (season, round, driver_id))
    FROM lap_times ANTI JOIN race_results USING (season, round, driver_id)
    UNION ALL
    SELECT 'pit_stops_results', (SELECT count(*) FROM pit_stops), count(*), count(DISTINCT (season, round, driver_id))
    FROM pit_stops ANTI JOIN race_results USING (season, round, driver_id)
    UNION ALL
    SELECT 'tyres_crosswalk', (SELECT count(*) FROM tyre_laps), count(*), count(DISTINCT (season, round, timing_code))
    FROM tyre_laps ANTI JOIN driver_crosswalk USING (season, round, timing_code)
)
SELECT *, 100 * (1 - orphan_rows / nullif(source_rows, 0)) AS coverage_pct FROM lost
