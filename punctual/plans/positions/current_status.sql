-- uses: located_pings, located_calls
SELECT ping_id,
       min(p.distance_meters - c.distance_meters) FILTER (fraction <= actual_fraction)
           AS from_prev_m,
       min(c.distance_meters - p.distance_meters) FILTER (fraction > actual_fraction) AS to_next_m,
       CASE WHEN from_prev_m IS NULL AND to_next_m IS NULL THEN NULL
            WHEN from_prev_m < 30 OR to_next_m < 30 THEN 'STOPPED_AT'
            WHEN to_next_m < 150 THEN 'INCOMING_AT'
            ELSE 'IN_TRANSIT_TO' END AS derived_status,
       current_status AS reported_status
FROM located_pings p LEFT JOIN located_calls c USING (trip_id)
GROUP BY ping_id, current_status
