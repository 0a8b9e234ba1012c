-- Every race listed in a current calendar document, typed.
WITH lists AS (
    SELECT doc_id, season, doc ->> '$.MRData.url' AS url, doc -> '$.MRData.RaceTable.Races[*]' AS items
    FROM current_documents WHERE dataset = 'calendar'
), entries AS (
    SELECT doc_id, season AS doc_season, url, generate_subscripts(items, 1) AS ordinal, unnest(items) AS e FROM lists
)
SELECT doc_id, doc_season, ordinal,
    try_cast(regexp_extract(trim(e ->> 'season'), '^(\d+)(\.0+)?$', 1) AS INT) AS season,
    try_cast(regexp_extract(trim(e ->> 'round'), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS round,
    trim(e ->> 'raceName') AS race_name,
    try_cast(regexp_extract(trim(e ->> 'date'), '^\d{4}-\d\d-\d\d$') AS DATE) AS race_date,
    trim(e ->> 'time') AS race_time,
    epoch_ms(try_cast('1970-01-01 ' || nullif(regexp_extract(
        race_time, '^(\d\d:\d\d:\d\d)Z?$', 1), '') AS TIMESTAMP)) AS race_time_millis,
    trim(e ->> 'url') AS race_url,
    trim(e ->> '$.Circuit.circuitId') AS circuit_id,
    trim(e ->> '$.Circuit.circuitName') AS circuit_name,
    trim(e ->> '$.Circuit.url') AS circuit_url,
    try_cast(e ->> '$.Circuit.Location.lat' AS DOUBLE) AS circuit_lat,
    try_cast(e ->> '$.Circuit.Location.long' AS DOUBLE) AS circuit_long,
    trim(e ->> '$.Circuit.Location.locality') AS circuit_locality,
    trim(e ->> '$.Circuit.Location.country') AS circuit_country,
    try_cast(e ->> '$.FirstPractice.date' AS DATE) AS first_practice_date,
    try_cast(e ->> '$.SecondPractice.date' AS DATE) AS second_practice_date,
    try_cast(e ->> '$.ThirdPractice.date' AS DATE) AS third_practice_date,
    try_cast(e ->> '$.Qualifying.date' AS DATE) AS qualifying_date,
    trim(url) AS source_url
FROM entries
