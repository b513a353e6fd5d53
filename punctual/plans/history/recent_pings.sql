SELECT ping_id, received_at, vehicle_id, trip_id, route_id, vehicle_lat, vehicle_lon,
       (max(epoch_us(received_at)) OVER () - epoch_us(received_at)) / 1e6 AS age_sec
FROM vehicle_positions QUALIFY age_sec < 300
