SELECT stop_times.*, route_id, coalesce(parent_station, stop_id) AS place_id
FROM stop_times JOIN stops USING (stop_id) JOIN trips USING (trip_id)
