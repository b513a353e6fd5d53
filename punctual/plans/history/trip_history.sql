-- uses: dated_pings
SELECT ping_id, trip_id, row_number() OVER trip AS ping_no, received_at, vehicle_id,
       vehicle_lat, vehicle_lon, (received_us - lag(received_us) OVER trip) / 1e6 AS gap_sec
FROM dated_pings WHERE trip_id IS NOT NULL
WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at, ping_id)
