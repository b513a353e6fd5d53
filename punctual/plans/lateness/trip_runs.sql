-- uses: kept_pings
SELECT trip_id, service_date, vehicle_id, route_id, count(*) AS pings,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       first(lateness_sec ORDER BY received_at, ping_id) AS start_lateness_sec,
       last(lateness_sec ORDER BY received_at, ping_id) AS end_lateness_sec,
       quantile_cont(lateness_us, 0.5) / 1e6 AS median_lateness_sec,
       max(actual_fraction) - min(actual_fraction) AS covered
FROM kept_pings GROUP BY ALL
