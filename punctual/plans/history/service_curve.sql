-- uses: dated_pings
SELECT coalesce(hour(local_time), -1)::INTEGER AS local_hour,
       count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
FROM dated_pings GROUP BY ROLLUP (hour(local_time))
