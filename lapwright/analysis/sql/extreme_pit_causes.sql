SELECT season, count(*) AS extreme_stops, count(*) FILTER (event_same_lap) AS on_stoppage_lap,
    count(*) FILTER (event_previous_lap OR event_same_lap OR event_next_lap) AS near_stoppage,
    100 * near_stoppage / extreme_stops AS near_stoppage_pct
FROM extreme_pit_context
GROUP BY season
