-- uses: observed_arrivals
WITH gaps AS (
    SELECT route_id, stop_id, observed_sec - lag(observed_sec) OVER arrivals AS h,
           abs(arrival_time::BIGINT - lag(arrival_time) OVER arrivals) AS planned
    FROM observed_arrivals WHERE abs(delay_sec) < 1800
    WINDOW arrivals AS (
        PARTITION BY route_id, stop_id, service_date
        ORDER BY observed_sec, trip_id, vehicle_id, stop_sequence
    )
    QUALIFY trip_id <> lag(trip_id) OVER arrivals AND h <= 3600
)
SELECT route_id, stop_id, count(*) AS headways, count(*) FILTER (h < planned / 4) AS bunched,
       avg(h) AS mean_headway_sec, sum(h * h) / nullif(2 * sum(h), 0) AS expected_wait_sec
FROM gaps GROUP BY ALL
