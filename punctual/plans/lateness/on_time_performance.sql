-- uses: kept_pings
SELECT CASE WHEN agency_id IS NULL THEN 'network' WHEN route_id IS NULL THEN 'agency' ELSE 'route'
       END AS level,
       * REPLACE (coalesce(agency_id, '') AS agency_id, coalesce(route_id, '') AS route_id),
       on_time / pings AS on_time_share
FROM (
    SELECT agency_id, route_id, count(*) AS pings,
           count(*) FILTER (lateness_sec < -60) AS early,
           count(*) FILTER (lateness_sec BETWEEN -60 AND 300) AS on_time,
           count(*) FILTER (lateness_sec > 300) AS late
    FROM kept_pings JOIN routes USING (route_id)
    GROUP BY ROLLUP (agency_id, route_id) HAVING pings > 0
)
