-- uses: located_calls
WITH flagged AS (
    SELECT trip_id, start_date,
           trip_id IN (SELECT trip_id FROM trips) AS is_known,
           trip_id IN (SELECT trip_id FROM located_calls) AS has_progress
    FROM vehicle_positions
), counted AS (
    SELECT MAP {
        'total pings': count(*),
        'pings with trip_id': count(trip_id),
        'pings whose trip_id exists in gtfs_static.trips': count(*) FILTER (is_known),
        'pings whose trip has rows in trip_stop_progress': count(*) FILTER (has_progress),
        'pings with start_date populated': count(start_date),
        'pings with trip_id AND start_date AND matching static trip':
            count(start_date) FILTER (is_known)
    } AS stages
    FROM flagged
)
SELECT unnest(range(1, 7))::INTEGER AS stage_no, unnest(map_keys(stages)) AS stage,
       unnest(map_values(stages)) AS pings
FROM counted
