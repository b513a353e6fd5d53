-- uses: dated_pings
SELECT local_date, vehicle_id, coalesce(route_id, '') AS route_id,
       if(max(local_date) OVER () - local_date <= 2, 'raw', 'summary') AS tier,
       count(*) AS pings, count(DISTINCT trip_id) AS trips,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM dated_pings GROUP BY 1, 2, 3
