-- Every entry of every version of a results document, typed.
WITH lists AS (
    SELECT doc_id, try_cast(body AS JSON) -> '$.MRData.RaceTable.Races[0].Results[*]' AS items
    FROM bronze_documents WHERE dataset = 'results'
), entries AS (
    SELECT doc_id, generate_subscripts(items, 1) AS ordinal, unnest(items) AS e FROM lists
)
SELECT doc_id, ordinal,
    trim(e ->> '$.Driver.driverId') AS driver_id,
    try_cast(regexp_extract(trim(e ->> 'number'), '^(\d+)(\.0+)?$', 1) AS INT) AS driver_number,
    try_cast(e ->> '$.Driver.permanentNumber' AS INT) AS driver_permanent_number,
    trim(e ->> '$.Driver.code') AS driver_code,
    trim(e ->> '$.Driver.givenName') AS driver_given_name,
    trim(e ->> '$.Driver.familyName') AS driver_family_name,
    try_cast(e ->> '$.Driver.dateOfBirth' AS DATE) AS driver_date_of_birth,
    trim(e ->> '$.Driver.nationality') AS driver_nationality,
    trim(e ->> '$.Constructor.constructorId') AS constructor_id,
    trim(e ->> '$.Constructor.name') AS constructor_name,
    trim(e ->> '$.Constructor.nationality') AS constructor_nationality,
    try_cast(regexp_extract(trim(e ->> 'position'), '^(\d+)(\.0+)?$', 1) AS INT) AS finish_position,
    trim(e ->> 'positionText') AS position_text,
    try_cast(regexp_extract(trim(e ->> 'points'), '^-?\d+(\.\d+)?$') AS DOUBLE) AS points,
    try_cast(regexp_extract(trim(e ->> 'grid'), '^(\d+)(\.0+)?$', 1) AS INT) AS grid,
    try_cast(regexp_extract(trim(e ->> 'laps'), '^(\d+)(\.0+)?$', 1) AS INT) AS laps,
    trim(e ->> 'status') AS status,
    trim(e ->> '$.Time.time') AS race_time,
    try_cast(regexp_extract(trim(e ->> '$.Time.millis'), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS race_time_millis,
    try_cast(regexp_extract(trim(e ->> '$.FastestLap.rank'), '^(\d+)(\.0+)?$', 1) AS INT) AS fastest_lap_rank,
    try_cast(regexp_extract(trim(e ->> '$.FastestLap.lap'), '^(\d+)(\.0+)?$', 1) AS INT) AS fastest_lap,
    trim(e ->> '$.FastestLap.Time.time') AS fastest_lap_time,
    if(fastest_lap_time LIKE '%:%', 1000 * list_reduce(
        try_cast(string_split(regexp_extract(trim(fastest_lap_time), '^\d+(:\d\d){0,2}\.\d+$'), ':') AS DOUBLE[]),
        lambda total, part: total * 60 + part), NULL)::BIGINT AS fastest_lap_time_millis,
    try_cast(e ->> '$.FastestLap.AverageSpeed.speed' AS DOUBLE) AS fastest_lap_average_speed,
    trim(e ->> '$.FastestLap.AverageSpeed.units') AS fastest_lap_average_speed_unit
FROM entries
