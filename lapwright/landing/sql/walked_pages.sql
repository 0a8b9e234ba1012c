-- The pages that a client reads when it starts at offset 0 and follows each page to the next.
WITH RECURSIVE held AS (
    SELECT *, body_offset + body_limit AS next_offset FROM parsed_responses WHERE usable
    QUALIFY row_number() OVER (PARTITION BY dataset, season, round, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
), walk AS (
    SELECT *, body_total AS declared_total FROM held WHERE page_offset = 0
    UNION ALL
    SELECT p.*, w.declared_total
    FROM walk w JOIN held p ON (p.dataset, p.season, p.round, p.page_offset) = (w.dataset, w.season, w.round, w.next_offset)
    WHERE w.next_offset < w.declared_total AND w.next_offset > w.page_offset
)
SELECT *, CASE WHEN next_offset >= declared_total THEN 'finished'
               WHEN next_offset <= page_offset THEN 'stalled' ELSE 'interrupted' END AS ending
FROM walk
