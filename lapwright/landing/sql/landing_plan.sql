WITH due AS (
    SELECT season, round, circuit_id, unnest(['results', 'laps', 'pit_stops', 'tyres', 'weather']) AS dataset
    FROM silver_calendar
)
SELECT season, round, dataset, due.circuit_id, count(d.doc_id) AS versions,
    first(d.doc_id ORDER BY landed_at DESC, d.doc_id DESC) AS doc_id, if(versions > 0, 'skip', 'fetch') AS action
FROM due LEFT JOIN bronze_documents d USING (season, round, dataset)
WHERE season >= 2018 OR dataset NOT IN ('tyres', 'weather')
GROUP BY 1, 2, 3, 4
