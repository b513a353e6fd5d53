-- uses: located_pings, located_calls
WITH placed AS (
    SELECT p.trip_id, service_date, vehicle_id, route_id, ping_id, received_us,
           c.stop_id, stop_sequence
    FROM located_pings p
    LEFT JOIN located_calls c
        ON c.trip_id = p.trip_id AND abs(c.distance_meters - p.distance_meters) < 30
    QUALIFY row_number() OVER (
        PARTITION BY ping_id ORDER BY abs(c.distance_meters - p.distance_meters), stop_sequence
    ) = 1
), numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY trip_id, service_date, vehicle_id ORDER BY received_us, ping_id
           ) - row_number() OVER (
               PARTITION BY trip_id, service_date, vehicle_id, stop_sequence
               ORDER BY received_us, ping_id
           ) AS visit
    FROM placed
), visits AS (
    SELECT route_id, stop_id, (max(received_us) - min(received_us)) / 1e6 AS dwell
    FROM numbered WHERE stop_sequence IS NOT NULL
    GROUP BY trip_id, service_date, vehicle_id, route_id, stop_id, stop_sequence, visit
)
SELECT route_id, stop_id, count(*) AS visits,
       avg(dwell) AS mean_dwell_sec, max(dwell) AS max_dwell_sec
FROM visits GROUP BY ALL
