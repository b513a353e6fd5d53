-- uses: kept_pings
WITH medians AS (
    SELECT route_id, trip_id, count(DISTINCT service_date) AS days, count(*) AS pings,
           round(quantile_cont(lateness_us, 0.5) / 1e5) / 10 AS median_lateness_sec
    FROM kept_pings GROUP BY ALL HAVING days >= 2
)
SELECT route_id,
       row_number() OVER (PARTITION BY route_id ORDER BY median_lateness_sec DESC, trip_id)::INTEGER
           AS trip_rank,
       trip_id, days, pings, median_lateness_sec
FROM medians QUALIFY trip_rank <= 3
