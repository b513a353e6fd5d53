-- uses: kept_pings
WITH bins AS (
    SELECT route_id, (floor(lateness_sec / 60) * 60)::INTEGER AS bin_start_sec, count(*) AS pings
    FROM kept_pings GROUP BY ALL
)
SELECT *, pings / sum(pings) OVER route AS share,
       sum(pings) OVER (route ORDER BY bin_start_sec) / sum(pings) OVER route AS cumulative_share
FROM bins WINDOW route AS (PARTITION BY route_id)
