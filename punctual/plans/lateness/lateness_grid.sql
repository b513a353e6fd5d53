-- uses: kept_pings
SELECT floor(vehicle_lon * 100)::INTEGER AS cell_x, floor(vehicle_lat * 100)::INTEGER AS cell_y,
       count(*) AS pings, count(*) FILTER (lateness_sec > 300) AS late_pings,
       count(DISTINCT route_id) AS routes, avg(lateness_us) / 1e6 AS mean_lateness_sec
FROM kept_pings WHERE abs(vehicle_lat) <= 90 AND abs(vehicle_lon) <= 180
GROUP BY ALL
