WITH codes AS (
    SELECT * FROM (
        SELECT DISTINCT season, round, timing_code, driver_number, event_name
        FROM tyre_laps WHERE timing_code IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY season, round, timing_code) = 1
), cars AS (
    SELECT codes.*, count(driver_id) AS n, any_value(driver_id) AS id, any_value(driver_code) AS code,
        any_value(trim(driver_given_name || ' ' || driver_family_name)) AS name
    FROM codes LEFT JOIN race_results USING (season, round, driver_number)
    GROUP BY ALL
), judged AS (
    SELECT *, n = 1 AND upper(code) = upper(timing_code) AS ok FROM cars
)
SELECT season, round, timing_code, driver_number, event_name,
    CASE WHEN ok THEN 'NUMBER_AND_CODE' WHEN n = 1 THEN 'NUMBER_WITH_CODE_MISMATCH'
         WHEN n = 0 THEN 'NO_CANDIDATE' ELSE 'AMBIGUOUS_NUMBER' END AS match_method,
    CASE WHEN ok THEN 'MATCH_OK' WHEN n > 1 THEN 'AMBIGUO' ELSE 'SEM_MATCH' END AS match_status,
    if(ok, id, NULL) AS driver_id, if(ok, code, NULL) AS driver_code, if(ok, name, NULL) AS driver_name
FROM judged
