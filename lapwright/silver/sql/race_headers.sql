-- The race that each current results, laps or pit-stop document describes.
WITH races AS (
    SELECT *, if(dataset = 'laps', doc, doc -> '$.MRData.RaceTable.Races[0]') AS race,
        race -> if(dataset = 'laps', '$.circuit', '$.Circuit') AS place
    FROM current_documents WHERE dataset IN ('results', 'laps', 'pit_stops')
)
SELECT doc_id, dataset, season, round, race,
    trim(race ->> 'raceName') AS race_name,
    try_cast(regexp_extract(trim(race ->> 'date'), '^\d{4}-\d\d-\d\d$') AS DATE) AS race_date,
    trim(race ->> 'time') AS race_time,
    epoch_ms(try_cast('1970-01-01 ' || nullif(regexp_extract(
        race_time, '^(\d\d:\d\d:\d\d)Z?$', 1), '') AS TIMESTAMP)) AS race_time_millis,
    trim(race ->> 'url') AS race_url,
    try_cast(race ->> 'totalLaps' AS INT) AS total_laps,
    trim(place ->> 'circuitId') AS circuit_id,
    trim(place ->> 'circuitName') AS circuit_name,
    trim(place ->> 'url') AS circuit_url,
    try_cast(place ->> '$.Location.lat' AS DOUBLE) AS circuit_lat,
    try_cast(place ->> '$.Location.long' AS DOUBLE) AS circuit_long,
    trim(place ->> '$.Location.locality') AS circuit_locality,
    trim(place ->> '$.Location.country') AS circuit_country,
    trim(doc ->> '$.MRData.url') AS source_url
FROM races
