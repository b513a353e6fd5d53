-- uses: trip_runs
WITH paired AS (
    SELECT route_id, lag(end_lateness_sec) OVER runs AS x, start_lateness_sec AS y
    FROM trip_runs
    WINDOW runs AS (PARTITION BY vehicle_id ORDER BY first_seen, trip_id, service_date)
    QUALIFY trip_id <> lag(trip_id) OVER runs
        AND epoch_us(first_seen) - epoch_us(lag(last_seen) OVER runs) BETWEEN 0 AND 1800000000
)
SELECT route_id, count(*) AS pairs, avg(x) AS mean_end_sec, avg(y) AS mean_next_start_sec,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope
FROM paired GROUP BY route_id
