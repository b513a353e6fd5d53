-- uses: line_positions
SELECT trip_id, stop_sequence, stop_id, fraction, distance_meters, arrival_time, offset_m
FROM stop_times
JOIN stops USING (stop_id)
JOIN trips USING (trip_id)
JOIN line_positions p ON p.shape_id = trips.shape_id AND x = stop_lon AND y = stop_lat
