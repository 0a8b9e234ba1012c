WITH entries AS (
    SELECT 'calendar' AS dataset, doc_season AS season, doc_id AS document, json_array(season, round) AS entry_key,
        season IS NULL OR round IS NULL AS no_key
    FROM calendar_entries
    UNION ALL SELECT 'results', season, doc_id, json_array(doc_id, driver_id), driver_id IS NULL
    FROM result_entries JOIN race_headers USING (doc_id)
    UNION ALL SELECT 'laps', season, doc_id, json_array(doc_id, driver_id, lap), driver_id IS NULL OR lap IS NULL
    FROM lap_entries
    UNION ALL SELECT 'pit_stops', season, doc_id, json_array(doc_id, driver_id, stop), driver_id IS NULL OR stop IS NULL
    FROM pit_stop_entries
    UNION ALL SELECT 'tyres', season, round, json_array(round, session_code, timing_code, lap_number), lap_number IS NULL
    FROM tyre_entries
    UNION ALL SELECT 'weather', season, round, json_array(round, session_code, weather_time_seconds), false
    FROM silver_weather
), input AS (
    SELECT dataset, season, count(DISTINCT document) AS loaded, count(*) AS n, count(*) FILTER (no_key) AS no_key,
        count(DISTINCT entry_key) FILTER (copies > 1 AND NOT no_key) AS repeated
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, season, entry_key) AS copies FROM entries)
    GROUP BY ALL
), output AS (
    SELECT 'calendar' AS dataset, season, count(*) AS n, count(race_time_millis) AS timed FROM silver_calendar GROUP BY 2
    UNION ALL SELECT 'results', season, count(*), count(race_time_millis) FROM silver_results GROUP BY 2
    UNION ALL SELECT 'laps', season, count(*), count(lap_time_millis) FROM silver_laps GROUP BY 2
    UNION ALL SELECT 'pit_stops', season, count(*), count(duration_millis) FROM silver_pit_stops GROUP BY 2
    UNION ALL SELECT 'tyres', season, count(*), NULL FROM silver_tyres GROUP BY 2
    UNION ALL SELECT 'weather', season, count(*), count(weather_time_millis) FROM silver_weather GROUP BY 2
)
SELECT dataset, season, docs.n AS current_documents, docs.n - coalesce(loaded, 0) AS rejected_documents,
    coalesce(input.n, 0) AS received, coalesce(no_key, 0) AS keyless,
    received - keyless - coalesce(output.n, 0) AS removed, coalesce(output.n, 0) AS written,
    coalesce(repeated, 0) AS duplicate_groups, if(dataset = 'tyres', NULL, coalesce(output.timed, 0)) AS timed
FROM (SELECT dataset, season, count(*) AS n FROM current_documents GROUP BY ALL) docs
LEFT JOIN input USING (dataset, season)
LEFT JOIN output USING (dataset, season)
