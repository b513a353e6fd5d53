-- uses: kept_pings
SELECT route_id, to_timestamp(floor(received_us / 900e6) * 900) AS window_start,
       count(*) AS pings, count(*) FILTER (lateness_sec > 300) AS late_pings,
       avg(lateness_us) / 1e6 AS mean_lateness_sec, max(lateness_sec) AS max_lateness_sec
FROM kept_pings GROUP BY ALL
