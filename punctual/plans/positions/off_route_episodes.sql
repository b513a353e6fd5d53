-- uses: located_pings
WITH numbered AS (
    SELECT *, count(*) FILTER (offset_m <= 100) OVER (
        PARTITION BY vehicle_id, trip_id, service_date ORDER BY received_at, ping_id
    ) AS episode
    FROM located_pings
)
SELECT first(ping_id ORDER BY received_at, ping_id) AS first_ping_id,
       vehicle_id, trip_id, service_date, min(received_at) AS started_at,
       max(received_at) AS ended_at, count(*) AS pings, max(offset_m) AS max_offset_m
FROM numbered WHERE offset_m > 100
GROUP BY vehicle_id, trip_id, service_date, episode HAVING pings >= 3
