SELECT rank() OVER (ORDER BY constructor_id) AS team_key, constructor_id,
    max(COLUMNS('^constructor_(?:name|nationality)$'))
FROM race_results
WHERE constructor_id IS NOT NULL
GROUP BY constructor_id
