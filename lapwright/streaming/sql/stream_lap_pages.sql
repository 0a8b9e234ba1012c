WITH laps AS (
    SELECT * EXCLUDE (race), generate_subscripts(race -> '$.Laps[*]', 1) AS lap_ordinal, unnest(race -> '$.Laps[*]') AS l
    FROM parsed_responses WHERE dataset = 'laps'
), entries AS (
    SELECT * EXCLUDE (l), l ->> 'number' AS number,
        generate_subscripts(l -> '$.Timings[*]', 1) AS ordinal, unnest(l -> '$.Timings[*]') AS e
    FROM laps
)
SELECT season, round,
    try_cast(regexp_extract(trim(number), '^(\d+)(\.0+)?$', 1) AS INT) AS lap,
    trim(e ->> 'driverId') AS driver_id, page_id,
    try_cast(regexp_extract(trim(e ->> 'position'), '^(\d+)(\.0+)?$', 1) AS INT) AS track_position,
    list_reduce(
        try_cast(string_split(regexp_extract(trim(e ->> 'time'), '^\d+(:\d\d){0,2}\.\d+$'), ':') AS DOUBLE[]),
        lambda total, part: total * 60 + part) AS lap_time_seconds
FROM entries
WHERE lap IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round, lap, driver_id
    ORDER BY fetched_at DESC, page_id DESC, track_position NULLS LAST, lap_ordinal, ordinal) = 1
