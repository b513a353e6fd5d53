-- uses: service_days, dated_pings
WITH seen AS (
    SELECT DISTINCT trips.route_id, service_date, trip_id
    FROM dated_pings JOIN trips USING (trip_id)
)
SELECT route_id, service_date,
       count(due.trip_id) AS scheduled,
       count(*) FILTER (due.trip_id = seen.trip_id) AS delivered,
       count(*) FILTER (seen.trip_id IS NULL) AS missed,
       count(*) FILTER (due.trip_id IS NULL) AS unscheduled
FROM service_days due FULL JOIN seen USING (route_id, service_date, trip_id)
WHERE service_date > (SELECT min(local_date) FROM dated_pings)
  AND service_date < (SELECT max(local_date) FROM dated_pings)
GROUP BY ALL
