-- uses: observed_arrivals
SELECT route_id, stop_id, count(*) AS arrivals,
       count(*) FILTER (delay_sec BETWEEN -60 AND 300) AS on_time, avg(delay_sec) AS mean_delay_sec,
       quantile_cont(delay_sec, 0.5) AS median_delay_sec,
       quantile_cont(delay_sec, 0.95) AS p95_delay_sec
FROM observed_arrivals WHERE abs(delay_sec) < 1800 GROUP BY ALL
