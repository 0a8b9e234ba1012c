WITH records AS (
    SELECT 'tyres' AS dataset, * FROM tyre_laps UNION ALL BY NAME SELECT 'weather' AS dataset, * FROM weather_readings
), compared AS (
    SELECT t.*, e.season IS NULL AS unexpected,
        dataset = 'tyres' AND EXISTS (
            FROM bronze_documents d WHERE d.dataset = 'tyres' AND d.season = t.season AND d.round = t.round) AS present,
        [trim(regexp_replace(lower(regexp_replace(
            replace(strip_accents(coalesce(name, '')), chr(160), ' '), '[^\x00-\x7f]', '', 'g')), '\s+', ' ', 'g'))
         FOR name IN [t.event_name, e.event_name, t.event_location, e.event_location]] AS names
    FROM records t
    LEFT JOIN gold_dim_race r ON r.season = t.season AND r.round = t.round
    LEFT JOIN expected_events e ON e.season = t.season AND e.circuit_id = r.circuit_id
)
SELECT dataset, season, round, session_code,
    CASE
        WHEN bool_or(present) THEN 'already_landed'
        WHEN bool_or(unexpected) THEN 'no_expected_event'
        WHEN bool_or(names[1] != names[2]) THEN 'event_name'
        WHEN bool_or(names[3] != names[4]) THEN 'location'
        WHEN bool_or(year(event_date) != season) THEN 'event_date'
        ELSE 'landed'
    END AS status,
    count(*) AS records,
    if(dataset = 'tyres', coalesce(string_agg(DISTINCT compound, ', ' ORDER BY compound), ''), NULL) AS compounds
FROM compared
GROUP BY 1, 2, 3, 4
