-- uses: located_pings, located_calls
WITH timed AS (
    SELECT trip_id, {'frac': fraction, 'seq': stop_sequence, 'arrival': arrival_time} AS c
    FROM located_calls WHERE arrival_time IS NOT NULL
), around AS (
    SELECT ping_id, trip_id, actual_fraction,
           max(c) FILTER (c.frac <= actual_fraction) AS behind,
           min(c) FILTER (c.frac > actual_fraction) AS ahead
    FROM located_pings LEFT JOIN timed USING (trip_id) GROUP BY ALL
)
SELECT ping_id, trip_id, actual_fraction,
       behind.seq AS prev_sequence, behind.frac AS prev_frac, behind.arrival AS prev_arrival,
       ahead.seq AS next_sequence, ahead.frac AS next_frac, ahead.arrival AS next_arrival
FROM around
