-- uses: located_calls
SELECT trip_id, stop_sequence, stop_id, fraction, distance_meters FROM located_calls
