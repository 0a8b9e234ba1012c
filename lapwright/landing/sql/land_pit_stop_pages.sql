SELECT season, round,
    if(ending = 'finished', if(stops = declared_total, 'complete', 'count_mismatch'), ending) AS status,
    pages_read, stops, declared_total, if(ending = 'interrupted', lacking, NULL) AS next_offset
FROM walk_endings
WHERE dataset = 'pit_stops'
