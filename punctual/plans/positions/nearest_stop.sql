WITH measured AS (
    SELECT ping_id, s.stop_id,
           2 * 6371008.8 * asin(sqrt(least(1,
               pow(sin(radians(stop_lat - vehicle_lat) / 2), 2)
               + cos(radians(vehicle_lat)) * cos(radians(stop_lat))
                 * pow(sin(radians(stop_lon - vehicle_lon) / 2), 2)
           ))) AS distance_m
    FROM (FROM vehicle_positions WHERE abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180)
    JOIN (FROM stops WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180) s
        ON stop_lat BETWEEN vehicle_lat - 0.001 AND vehicle_lat + 0.001
    WHERE coalesce(location_type, 0) = 0
), nearest AS (
    SELECT * FROM measured WHERE distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY distance_m, stop_id) = 1
)
SELECT ping_id, nearest.stop_id, distance_m FROM vehicle_positions LEFT JOIN nearest USING (ping_id)
