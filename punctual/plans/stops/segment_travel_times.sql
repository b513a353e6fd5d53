-- uses: segment_traversals
SELECT route_id, from_stop_id, to_stop_id, count(*) AS traversals,
       quantile_cont(actual_sec, 0.5) AS median_sec, quantile_cont(actual_sec, 0.95) AS p95_sec,
       avg(actual_sec - scheduled_sec) AS mean_excess_sec
FROM segment_traversals GROUP BY ALL
