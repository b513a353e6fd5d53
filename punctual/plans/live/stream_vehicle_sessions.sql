-- uses: dated_pings
WITH gaps AS (
    SELECT *,
           received_us - lag(received_us) OVER (PARTITION BY vehicle_id ORDER BY received_us) AS gap
    FROM dated_pings
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 600e6) OVER (PARTITION BY vehicle_id ORDER BY received_us)
               AS spell
    FROM gaps
)
SELECT vehicle_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS pings, count(DISTINCT trip_id) AS trips
FROM numbered GROUP BY vehicle_id, spell
