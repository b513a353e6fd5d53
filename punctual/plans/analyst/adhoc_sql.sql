-- The route overview that runs when no other SQL is given.
-- uses: located_calls, shape_lengths
WITH spans AS (
    SELECT route_id, length_m, (max(fraction) - min(fraction)) * length_m AS served_m
    FROM located_calls JOIN trips USING (trip_id) JOIN shape_lengths USING (shape_id)
    GROUP BY route_id, shape_id, length_m
), seen AS (
    SELECT trips.route_id, received_at FROM vehicle_positions JOIN trips USING (trip_id)
)
SELECT route_id, agency_name,
       (SELECT count(*) FROM trips WHERE route_id = r.route_id) AS trips,
       (SELECT max(length_m) FROM spans WHERE route_id = r.route_id) AS longest_shape_m,
       (SELECT max(served_m) FROM spans WHERE route_id = r.route_id) AS longest_served_m,
       (SELECT count(*) FROM seen WHERE route_id = r.route_id) AS pings,
       (SELECT max(received_at) FROM seen WHERE route_id = r.route_id) AS last_seen
FROM routes r LEFT JOIN agency USING (agency_id)
