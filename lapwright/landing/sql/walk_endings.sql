-- How the walk of every requested download ends.
SELECT dataset, season, round, count(page_id) AS pages_read, max(declared_total) AS declared_total,
    coalesce(sum(json_array_length(race, '$.PitStops')), 0)::BIGINT AS stops,
    coalesce(arg_max(ending, page_offset), 'interrupted') AS ending,
    coalesce(arg_max(next_offset, page_offset), 0) AS lacking
FROM (SELECT DISTINCT dataset, season, round FROM api_pages) LEFT JOIN walked_pages USING (dataset, season, round)
GROUP BY ALL
