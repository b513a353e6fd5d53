-- uses: placed_calls, service_days
WITH RECURSIVE direct AS MATERIALIZED (
    SELECT a.place_id, a.departure_time, b.place_id AS to_place, b.arrival_time
    FROM placed_calls a JOIN placed_calls b USING (trip_id)
    WHERE trip_id IN (SELECT trip_id FROM service_days WHERE service_date = DATE '2026-11-02')
      AND b.stop_sequence > a.stop_sequence AND b.arrival_time BETWEEN a.departure_time AND 32400
), reached (origin_id, place_id, second) AS (
    SELECT stop_id, stop_id, 25200 FROM stops WHERE location_type = 1
    UNION
    SELECT origin_id, to_place, arrival_time
    FROM reached JOIN direct USING (place_id) WHERE departure_time >= second
)
SELECT origin_id, place_id, min(second) AS arrival_sec
FROM reached WHERE origin_id <> place_id GROUP BY ALL
