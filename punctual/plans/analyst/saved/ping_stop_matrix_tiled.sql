-- ping_stop_matrix.sql for a schedule that is too large to broadcast. A trip's result grows as
-- pings times calls, so it is joined in tiles of about a thousand of each.
WITH tiles AS (
    SELECT trip_id, ceil(pings / 1000) AS ping_lanes, ceil(calls / 1000) AS call_lanes
    FROM (SELECT trip_id, count(*) AS pings FROM vehicle_positions GROUP BY trip_id)
    JOIN (SELECT trip_id, count(*) AS calls FROM stop_times GROUP BY trip_id) USING (trip_id)
    DISTRIBUTE BY xxhash64(trip_id)
), ping AS (
    SELECT *, pmod(xxhash64(ping_id), ping_lanes) AS ping_lane,
           explode(sequence(0, call_lanes - 1)) AS call_lane
    FROM located_pings JOIN tiles USING (trip_id)
), progress AS (
    SELECT *, pmod(xxhash64(stop_sequence), call_lanes) AS call_lane,
           explode(sequence(0, ping_lanes - 1)) AS ping_lane
    FROM trip_stop_progress JOIN tiles USING (trip_id)
)
SELECT ping.ping_id, progress.stop_sequence, ping.vehicle_id, ping.received_at, ping.route_id,
       ping.actual_fraction, progress.fraction AS stop_fraction
FROM ping JOIN progress
    -- As one key, since Spark would otherwise leave both sides partitioned by trip alone.
    ON (ping.trip_id, ping.ping_lane, ping.call_lane)
     = (progress.trip_id, progress.ping_lane, progress.call_lane)
