-- uses: located_calls
WITH timed AS (
    SELECT trip_id, {'frac': fraction, 'seq': stop_sequence, 'us': arrival_time * 1e6} AS c
    FROM located_calls WHERE arrival_time IS NOT NULL
), around AS (
    SELECT trip_id, stop_sequence, stop_id, fraction,
           max(c) FILTER (c.frac <= fraction) AS a, min(c) FILTER (c.frac > fraction) AS b
    FROM located_calls LEFT JOIN timed USING (trip_id) WHERE arrival_time IS NULL GROUP BY ALL
)
SELECT trip_id, stop_sequence, stop_id,
       (a.us + round((fraction - a.frac) / (b.frac - a.frac) * (b.us - a.us))) / 1e6
           AS estimated_sec
FROM around
