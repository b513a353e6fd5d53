-- uses: placed_calls
WITH RECURSIVE direct AS MATERIALIZED (
    SELECT DISTINCT a.place_id, b.place_id AS to_place
    FROM placed_calls a JOIN placed_calls b USING (trip_id) WHERE b.stop_sequence > a.stop_sequence
), reached (place_id, rides) USING KEY (place_id) AS (
    SELECT DISTINCT place_id, 0 FROM placed_calls
    WHERE route_id = (SELECT route_id FROM trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT DISTINCT to_place, rides + 1 FROM reached JOIN direct USING (place_id)
    WHERE to_place NOT IN (SELECT place_id FROM recurring.reached)
)
SELECT place_id, rides, count(DISTINCT route_id) AS routes
FROM placed_calls LEFT JOIN reached USING (place_id) GROUP BY ALL
