-- uses: dated_pings, line_positions
SELECT v.* REPLACE (trips.route_id AS route_id), trips.shape_id,
       fraction AS actual_fraction, distance_meters, offset_m
FROM dated_pings v
JOIN trips USING (trip_id)
JOIN line_positions p ON p.shape_id = trips.shape_id AND x = vehicle_lon AND y = vehicle_lat
