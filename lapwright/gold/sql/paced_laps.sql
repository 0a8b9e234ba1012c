-- The rows of the lap fact under their natural keys.
WITH flagged AS (
    SELECT *, lap_median / nullif(race_median, 0) > 2 AS collective_event,
        CASE WHEN pit_stop OR collective_event THEN false WHEN collective_event IS NOT NULL THEN true END AS comparable
    FROM lap_medians
), field AS (
    SELECT season, round, lap, nullif(median(lap_time_seconds), 0) AS par FROM flagged WHERE comparable GROUP BY ALL
)
SELECT flagged.*, if(comparable, 100 * (lap_time_seconds / par - 1), NULL) AS pace_delta_pct
FROM flagged LEFT JOIN field USING (season, round, lap)
