-- Each logged response once, with its first race and paging numbers if it succeeded.
WITH responses AS (
    SELECT DISTINCT *, if(http_status = 200, try_cast(body AS JSON), NULL) -> 'MRData' AS doc FROM api_pages
)
SELECT * EXCLUDE (body, doc), doc -> '$.RaceTable.Races[0]' AS race,
    try_cast(regexp_extract(trim(doc ->> 'offset'), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS body_offset,
    try_cast(regexp_extract(trim(doc ->> 'limit'), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS body_limit,
    try_cast(regexp_extract(trim(doc ->> 'total'), '^(\d+)(\.0+)?$', 1) AS BIGINT) AS body_total,
    race IS NOT NULL AND body_offset + body_limit + body_total IS NOT NULL AS usable
FROM responses
