-- uses: located_pings, located_calls
SELECT ping_id, stop_sequence, vehicle_id, received_at, route_id, actual_fraction,
       fraction AS stop_fraction
FROM located_pings JOIN located_calls USING (trip_id)
