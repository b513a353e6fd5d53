-- uses: observed_arrivals
WITH numbered AS (
    SELECT * FROM observed_arrivals JOIN (
        SELECT trip_id, stop_sequence,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS call_no
        FROM stop_times
    ) USING (trip_id, stop_sequence)
)
SELECT trip_id, service_date, vehicle_id, a.stop_sequence, a.route_id, a.observed_sec,
       a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
       b.arrival_time::BIGINT - a.arrival_time AS scheduled_sec,
       b.observed_sec - a.observed_sec AS actual_sec
FROM numbered a JOIN numbered b USING (trip_id, service_date, vehicle_id)
WHERE b.call_no = a.call_no + 1 AND actual_sec > 0 AND actual_sec < 1800
