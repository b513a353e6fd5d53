-- uses: zoned_pings
WITH periods AS (
    SELECT route_id, agency_timezone,
           if(day BETWEEN '2026-10-26' AND '2026-11-01', us / 1e6, NULL) AS earlier,
           if(day BETWEEN '2026-11-02' AND '2026-11-08', us / 1e6, NULL) AS later
    FROM zoned_pings
)
SELECT route_id, agency_timezone, count(earlier) AS pings_before, count(later) AS pings_after,
       quantile_cont(earlier, 0.5) AS median_before_sec,
       quantile_cont(later, 0.5) AS median_after_sec,
       quantile_cont(earlier, 0.95) AS p95_before_sec,
       quantile_cont(later, 0.95) AS p95_after_sec,
       quantile_cont(later, 0.5) - quantile_cont(earlier, 0.5) AS median_change_sec
FROM periods WHERE coalesce(earlier, later) IS NOT NULL GROUP BY ALL
