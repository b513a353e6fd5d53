-- Every route: its operator, trips, longest shape, longest stretch with stops, and pings.
WITH served AS (
    SELECT DISTINCT route_id, shape_id, stop_id FROM stop_times JOIN trips USING (trip_id)
), positions AS (
    SELECT route_id, shape_id,
           ST_LineLocatePoint(geom, ST_MakePoint(stop_lon, stop_lat)) AS fraction
    FROM served JOIN stops USING (stop_id) JOIN shapes_geom USING (shape_id)
), spans AS (
    SELECT route_id, shape_id, max(fraction) - min(fraction) AS served_share
    FROM positions GROUP BY ALL HAVING count(fraction) > 0
), lengths AS (
    SELECT route_id, max(metres) AS longest_shape_m, max(metres * served_share) AS longest_served_m
    FROM spans JOIN (SELECT shape_id, ST_Length(geom) AS metres FROM shapes_geom) USING (shape_id)
    GROUP BY ALL
), activity AS (
    SELECT route_id, count(*) AS trips, sum(pings) AS pings, max(last_seen) AS last_seen
    FROM trips LEFT JOIN (
        SELECT trip_id, count(*) AS pings, max(received_at) AS last_seen
        FROM vehicle_positions GROUP BY ALL
    ) USING (trip_id)
    GROUP BY ALL
)
SELECT route_id, agency_name, coalesce(trips, 0) AS trips, longest_shape_m, longest_served_m,
       coalesce(pings, 0) AS pings, last_seen
FROM routes
LEFT JOIN agency USING (agency_id)
LEFT JOIN activity USING (route_id)
LEFT JOIN lengths USING (route_id)
