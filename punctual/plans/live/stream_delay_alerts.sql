-- uses: kept_pings
SELECT trip_id, service_date, vehicle_id, route_id, min(received_at) AS first_late_at,
       list_sort(list(DISTINCT received_at))[3] AS alert_at, max(lateness_sec) AS max_lateness_sec
FROM kept_pings WHERE lateness_sec > 300
GROUP BY ALL HAVING alert_at IS NOT NULL
