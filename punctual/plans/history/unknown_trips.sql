WITH unknown AS (
    SELECT * REPLACE (coalesce(route_id, '') AS route_id)
    FROM vehicle_positions ANTI JOIN trips USING (trip_id) WHERE trip_id IS NOT NULL
)
SELECT route_id, route_id IN (SELECT route_id FROM routes) AS route_known, count(*) AS pings,
       count(DISTINCT trip_id) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM unknown GROUP BY route_id
