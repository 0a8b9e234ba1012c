-- Every timing of a current laps document, typed.
WITH lists AS (
    SELECT doc_id, season, race -> '$.Laps[*]' AS items FROM race_headers WHERE dataset = 'laps'
), laps AS (
    SELECT doc_id, season, generate_subscripts(items, 1) AS lap_ordinal, unnest(items) AS l FROM lists
), entries AS (
    SELECT doc_id, season, lap_ordinal, l ->> 'number' AS number,
        generate_subscripts(l -> '$.Timings[*]', 1) AS ordinal, unnest(l -> '$.Timings[*]') AS e
    FROM laps
)
SELECT doc_id, season, lap_ordinal, ordinal,
    try_cast(regexp_extract(trim(number), '^(\d+)(\.0+)?$', 1) AS INT) AS lap,
    trim(e ->> 'driverId') AS driver_id,
    try_cast(regexp_extract(trim(e ->> 'position'), '^(\d+)(\.0+)?$', 1) AS INT) AS track_position,
    trim(e ->> 'time') AS lap_time,
    list_reduce(
        try_cast(string_split(regexp_extract(trim(lap_time), '^\d+(:\d\d){0,2}\.\d+$'), ':') AS DOUBLE[]),
        lambda total, part: total * 60 + part) AS lap_time_seconds
FROM entries
