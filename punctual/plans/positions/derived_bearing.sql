WITH moves AS (
    SELECT ping_id, vehicle_id, lag(ping_id) OVER reports AS prev_ping_id,
           vehicle_lon - lag(vehicle_lon) OVER reports AS east,
           vehicle_lat - lag(vehicle_lat) OVER reports AS north
    FROM vehicle_positions WHERE isfinite(vehicle_lon) AND isfinite(vehicle_lat)
    WINDOW reports AS (
        PARTITION BY vehicle_id ORDER BY coalesce(vehicle_timestamp, received_at), ping_id
    )
)
SELECT ping_id, vehicle_id, prev_ping_id,
       if(east = 0 AND north = 0, NULL, (450 - degrees(atan2(north, east))) % 360) AS bearing_deg
FROM moves
