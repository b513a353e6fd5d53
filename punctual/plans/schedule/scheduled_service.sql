-- uses: service_days
WITH spans AS (
    SELECT trip_id, min(arrival_time) AS starts, max(arrival_time) AS ends
    FROM stop_times WHERE arrival_time IS NOT NULL GROUP BY trip_id
), dated AS (
    SELECT * FROM service_days JOIN spans USING (trip_id)
), at_start AS (
    SELECT route_id, service_date, a.trip_id, a.starts, a.ends,
           count(*) FILTER (b.starts <= a.starts AND a.starts < b.ends) AS under_way
    FROM dated a JOIN dated b USING (route_id, service_date)
    GROUP BY ALL
)
SELECT route_id, service_date, count(*) AS trips, min(starts) AS first_sec, max(ends) AS last_sec,
       sum(ends::BIGINT - starts)::BIGINT AS service_sec, max(under_way) AS peak_trips
FROM at_start GROUP BY route_id, service_date
