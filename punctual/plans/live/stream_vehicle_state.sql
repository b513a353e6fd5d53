SELECT vehicle_id, ping_id, received_at, trip_id, route_id, vehicle_lat, vehicle_lon,
       count(*) OVER (PARTITION BY vehicle_id) AS pings
FROM vehicle_positions
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY received_at DESC, ping_id DESC) = 1
