-- uses: located_pings, located_calls
WITH steps AS (
    SELECT trip_id, service_date, vehicle_id, route_id, ping_id,
           lag(received_us) OVER run AS t0, received_us AS t1,
           lag(actual_fraction) OVER run AS f0, actual_fraction AS f1,
           abs(distance_meters - lag(distance_meters) OVER run) AS moved_m
    FROM located_pings
    WINDOW run AS (PARTITION BY trip_id, service_date, vehicle_id ORDER BY received_at, ping_id)
)
SELECT trip_id, service_date, vehicle_id, stop_sequence, route_id, stop_id, arrival_time,
       (t0 + floor(round((fraction - f0) / (f1 - f0) * (t1 - t0), 4))::BIGINT) // 1000000
           AS observed_sec,
       observed_sec - epoch(
           timezone('America/Los_Angeles', service_date + to_seconds(arrival_time))
       )::BIGINT AS delay_sec
FROM steps JOIN located_calls USING (trip_id)
WHERE f0 < fraction AND fraction <= f1 AND t1 - t0 <= 120e6 AND moved_m <= 2000
QUALIFY row_number() OVER (
    PARTITION BY trip_id, service_date, vehicle_id, stop_sequence ORDER BY t1, ping_id
) = 1
