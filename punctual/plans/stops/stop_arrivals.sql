-- uses: observed_arrivals
SELECT trip_id, service_date, vehicle_id, stop_sequence, route_id, stop_id,
       to_timestamp(observed_sec) AS observed_at, delay_sec
FROM observed_arrivals
