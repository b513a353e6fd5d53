SELECT vehicle_id, received_at, count(*) AS pings,
       min(ping_id) AS first_ping_id, max(ping_id) AS last_ping_id,
       count(DISTINCT (trip_id, vehicle_lat, vehicle_lon)) > 1 AS is_conflict
FROM vehicle_positions GROUP BY vehicle_id, received_at HAVING pings > 1
