WITH reports AS (
    SELECT vehicle_id, vehicle_timestamp,
           (epoch_us(received_at) - epoch_us(vehicle_timestamp)) / 1e6 AS age,
           lag(vehicle_timestamp) OVER (PARTITION BY vehicle_id ORDER BY received_at, ping_id)
               AS earlier
    FROM vehicle_positions WHERE vehicle_timestamp IS NOT NULL
)
SELECT vehicle_id, count(*) AS pings,
       count(*) FILTER (vehicle_timestamp = earlier) AS repeated,
       count(*) FILTER (vehicle_timestamp < earlier) AS backwards,
       count(*) FILTER (age > 90) AS stale,
       quantile_cont(age, 0.5) AS median_age_sec, max(age) AS max_age_sec
FROM reports GROUP BY vehicle_id
