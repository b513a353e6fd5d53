-- uses: located_pings
SELECT ping_id, trip_id, route_id, shape_id, service_date, actual_fraction, distance_meters
FROM located_pings
