-- uses: kept_pings
SELECT service_date, route_id, count(*) AS pings, avg(lateness_us) / 1e6 AS mean_lateness_sec,
       min(lateness_sec) AS min_lateness_sec, max(lateness_sec) AS max_lateness_sec
FROM kept_pings GROUP BY ALL
