-- Every stop of a current pit-stop document, typed.
WITH lists AS (
    SELECT doc_id, season, race -> '$.PitStops[*]' AS items FROM race_headers WHERE dataset = 'pit_stops'
), entries AS (
    SELECT doc_id, season, generate_subscripts(items, 1) AS ordinal, unnest(items) AS e FROM lists
)
SELECT doc_id, season, ordinal,
    trim(e ->> 'driverId') AS driver_id,
    try_cast(regexp_extract(trim(e ->> 'stop'), '^(\d+)(\.0+)?$', 1) AS INT) AS stop,
    try_cast(regexp_extract(trim(e ->> 'lap'), '^(\d+)(\.0+)?$', 1) AS INT) AS lap,
    trim(e ->> 'time') AS pit_stop_time,
    list_reduce(
        try_cast(string_split(regexp_extract(trim(e ->> 'duration'), '^\d+(:\d\d){0,2}\.\d+$'), ':') AS DOUBLE[]),
        lambda total, part: total * 60 + part) AS duration
FROM entries
