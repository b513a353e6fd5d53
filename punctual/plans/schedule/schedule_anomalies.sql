-- uses: located_calls
SELECT trip_id, stop_sequence, 'time_backwards' AS problem, stop_id,
       lag(arrival_time::DOUBLE) OVER (PARTITION BY trip_id ORDER BY stop_sequence)
           - arrival_time AS amount
FROM stop_times WHERE arrival_time IS NOT NULL QUALIFY amount > 0
UNION ALL
SELECT trip_id, stop_sequence, 'position_backwards', stop_id,
       lag(distance_meters) OVER (PARTITION BY trip_id ORDER BY stop_sequence)
           - distance_meters AS amount
FROM located_calls QUALIFY amount > 1
UNION ALL
SELECT trip_id, stop_sequence, 'far_from_shape', stop_id, offset_m
FROM located_calls WHERE offset_m > 100
