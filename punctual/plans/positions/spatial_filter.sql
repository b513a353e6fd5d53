WITH points (kind, object_id, lon, lat) AS (
    SELECT 'ping', ping_id::VARCHAR, vehicle_lon, vehicle_lat FROM vehicle_positions
    UNION ALL SELECT 'stop', stop_id, stop_lon, stop_lat FROM stops
    UNION ALL SELECT 'shape', shape_id, shape_pt_lon, shape_pt_lat FROM shapes
)
SELECT kind, object_id,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM points WHERE isfinite(lon) AND isfinite(lat)
GROUP BY kind, object_id
HAVING max_lon >= -120.94 AND min_lon <= -120.90 AND max_lat >= 36.04 AND min_lat <= 36.08
