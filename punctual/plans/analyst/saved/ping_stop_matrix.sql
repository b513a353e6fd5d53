-- Where each vehicle is on its trip's shape, beside where each of the trip's calls is.
-- actual_fraction is ST_LineLocatePoint(shapes_geom.geom, vehicle_positions.geom), done in bulk.
SELECT ping.ping_id, progress.stop_sequence, ping.vehicle_id, ping.received_at, ping.route_id,
       ping.actual_fraction, progress.fraction AS stop_fraction
FROM located_pings AS ping
JOIN trip_stop_progress AS progress USING (trip_id)
