-- uses: located_pings
SELECT ping_id, vehicle_id, trip_id, service_date,
       distance_meters - lag(distance_meters) OVER run AS moved_m,
       (reported_us - lag(reported_us) OVER run) / 1e6 AS elapsed_sec,
       moved_m / nullif(elapsed_sec, 0) AS speed_mps
FROM (
    SELECT *, epoch_us(coalesce(vehicle_timestamp, received_at)) AS reported_us FROM located_pings
)
WINDOW run AS (PARTITION BY vehicle_id, trip_id, service_date ORDER BY reported_us, ping_id)
