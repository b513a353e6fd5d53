-- uses: dated_pings, ping_brackets, kept_pings
WITH explained AS (
    SELECT local_date, vehicle_id,
           CASE WHEN v.trip_id IS NULL THEN 'no_trip'
                WHEN v.trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
                WHEN actual_fraction IS NULL THEN 'not_located'
                WHEN prev_frac IS NULL AND next_frac IS NULL THEN 'no_timed_calls'
                WHEN prev_frac IS NULL THEN 'before_first_stop'
                WHEN next_frac IS NULL THEN 'past_last_stop'
                WHEN ping_id NOT IN (SELECT ping_id FROM kept_pings) THEN 'outlier'
                ELSE 'kept' END AS reason
    FROM dated_pings v LEFT JOIN ping_brackets USING (ping_id)
)
SELECT local_date, reason, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
FROM explained GROUP BY ALL
