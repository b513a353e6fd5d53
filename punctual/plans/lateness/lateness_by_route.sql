-- uses: kept_pings
SELECT route_id, count(*) AS pings,
       round(avg(lateness_us) / 1e5) / 10 AS mean_lateness_sec,
       round(quantile_cont(lateness_us, 0.5) / 1e5) / 10 AS median_lateness_sec,
       round(round(quantile_cont(lateness_us, 0.95), 2) / 1e5) / 10 AS p95_lateness_sec,
       round(min(lateness_us) / 1e5) / 10 AS min_lateness_sec,
       round(max(lateness_us) / 1e5) / 10 AS max_lateness_sec
FROM kept_pings GROUP BY route_id ORDER BY median_lateness_sec DESC, route_id
