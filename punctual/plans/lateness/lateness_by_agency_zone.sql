-- uses: zoned_pings
SELECT route_id, agency_id, agency_timezone, count(*) AS pings,
       round(avg(us) / 1e5) / 10 AS mean_lateness_sec,
       round(quantile_cont(us, 0.5) / 1e5) / 10 AS median_lateness_sec,
       round(round(quantile_cont(us, 0.95), 2) / 1e5) / 10 AS p95_lateness_sec,
       round(min(us) / 1e5) / 10 AS min_lateness_sec,
       round(max(us) / 1e5) / 10 AS max_lateness_sec
FROM zoned_pings GROUP BY ALL
