WITH used AS (
    SELECT season, compound, count(*) AS n FROM tyre_laps WHERE compound IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT season, unnest((SELECT list(DISTINCT compound) FROM used)) AS compound FROM (SELECT DISTINCT season FROM used)
)
SELECT season, compound, coalesce(n, 0) AS records, 100 * records / sum(n) OVER (PARTITION BY season) AS season_pct,
    (sum(n) OVER (PARTITION BY compound))::BIGINT AS compound_records,
    count(n) OVER (PARTITION BY compound) AS compound_seasons, 100 * compound_records / sum(n) OVER () AS overall_pct
FROM cells LEFT JOIN used USING (season, compound)
