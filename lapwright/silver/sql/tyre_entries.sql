-- Every record of an accepted tyre document, typed.
SELECT * EXCLUDE (dataset, e),
    trim(e ->> 'Driver') AS timing_code,
    try_cast(regexp_extract(trim(e ->> 'DriverNumber'), '^(\d+)(\.0+)?$', 1) AS INT) AS driver_number,
    try_cast(regexp_extract(trim(e ->> 'LapNumber'), '^(\d+)(\.0+)?$', 1) AS INT) AS lap_number,
    try_cast(regexp_extract(trim(e ->> 'Stint'), '^(\d+)(\.0+)?$', 1) AS INT) AS stint,
    trim(e ->> 'Compound') AS compound,
    try_cast(regexp_extract(trim(e ->> 'TyreLife'), '^(\d+)(\.0+)?$', 1) AS INT) AS tyre_life,
    try_cast(e ->> 'FreshTyre' AS BOOLEAN) AS fresh_tyre
FROM session_entries
WHERE dataset = 'tyres'
