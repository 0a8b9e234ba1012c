WITH compared AS (
    SELECT d.*, e.season IS NOT NULL AS is_expected,
        json_array_length(doc, if(dataset = 'tyres', '$.laps', '$.weather'))::BIGINT AS entries,
        [trim(regexp_replace(lower(regexp_replace(
            replace(strip_accents(coalesce(name, '')), chr(160), ' '), '[^\x00-\x7f]', '', 'g')), '\s+', ' ', 'g'))
         FOR name IN [doc ->> 'event_name', e.event_name, doc ->> 'location', e.event_location,
                      doc ->> 'circuit', e.circuit]] AS names
    FROM current_documents d LEFT JOIN expected_events e ON e.circuit_id = d.circuit_id AND e.season = d.season
    WHERE dataset IN ('tyres', 'weather')
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN NOT is_expected THEN 'no_expected_event'
        WHEN try_cast(doc ->> 'season' AS DOUBLE) IS DISTINCT FROM season THEN 'season'
        WHEN names[1] != names[2] THEN 'event_name'
        WHEN names[3] != names[4] THEN 'location'
        WHEN names[5] != names[6] THEN 'circuit'
        WHEN left(doc ->> 'event_date', 4) IS DISTINCT FROM season::VARCHAR THEN 'event_date'
        WHEN coalesce(entries, 0) = 0 THEN 'no_records'
    END AS reason
    FROM compared
)
SELECT dataset, season, round, doc_id, reason IS NULL AS accepted, reason, if(accepted, entries, NULL) AS records
FROM judged
