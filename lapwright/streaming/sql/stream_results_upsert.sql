WITH latest AS (
    SELECT season, round, doc_id FROM bronze_documents SEMI JOIN result_entries USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY season, round ORDER BY landed_at DESC, doc_id DESC) = 1
)
SELECT season, round, driver_id, doc_id, driver_number, constructor_id, grid, finish_position, points, laps, status,
    race_time_millis
FROM latest JOIN result_entries USING (doc_id)
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id, driver_id ORDER BY ordinal) = 1
