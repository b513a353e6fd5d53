WITH RECURSIVE climbs (stop_id, reached, path) AS (
    SELECT stop_id, stop_id, []::VARCHAR[] FROM stops
    UNION ALL
    SELECT climbs.stop_id, parent_station, list_append(path, reached)
    FROM climbs JOIN stops ON stops.stop_id = reached
    WHERE parent_station IS NOT NULL AND NOT list_contains(path, reached)
)
SELECT stop_id,
       CASE WHEN list_contains(path, reached) THEN 'cycle'
            WHEN is_stop THEN 'ok'
            ELSE 'orphan' END AS outcome,
       if(outcome = 'ok', reached, NULL) AS root_stop_id,
       if(outcome = 'ok', len(path), NULL)::INTEGER AS depth
FROM climbs LEFT JOIN (SELECT stop_id AS reached, true AS is_stop FROM stops) USING (reached)
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY stop_id)
