WITH held AS (
    SELECT *, len(CASE dataset WHEN 'results' THEN race -> '$.Results[*]' WHEN 'pit_stops' THEN race -> '$.PitStops[*]'
                  ELSE race -> '$.Laps[*].Timings[*]' END) AS entries
    FROM parsed_responses WHERE usable
    QUALIFY row_number() OVER (PARTITION BY dataset, season, round, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
), covered AS (
    SELECT dataset, season, round, count(*) AS pages,
        list_unique(flatten(list(range(body_offset, body_offset + entries))))::BIGINT AS numbers
    FROM held GROUP BY ALL
)
SELECT dataset, season, round, count(*) AS responses, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (NOT usable) AS unusable, coalesce(max(pages), 0) AS pages_held,
    coalesce(max(numbers), 0) AS entries_covered,
    first(body_total ORDER BY fetched_at DESC, page_id DESC) FILTER (usable) AS declared_total,
    coalesce(entries_covered = declared_total, false) AS complete
FROM parsed_responses LEFT JOIN covered USING (dataset, season, round)
GROUP BY 1, 2, 3
