SELECT season, round, driver_id, race_name, race_date, circuit_id, circuit_name, circuit_lat, circuit_long,
    circuit_locality, circuit_country, e.* EXCLUDE (doc_id, ordinal, driver_id), source_url
FROM result_entries e JOIN race_headers h ON h.doc_id = e.doc_id
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round, driver_id ORDER BY ordinal) = 1
