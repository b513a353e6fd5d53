SELECT stop_id, stop_lon AS lon, stop_lat AS lat, stop_name, parent_station
FROM stops WHERE isfinite(stop_lon) AND isfinite(stop_lat)
