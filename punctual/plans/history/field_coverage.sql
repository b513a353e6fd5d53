WITH fields AS (
    SELECT coalesce(agency_id, '(unknown)') AS agency_id,
           unnest(map_entries(MAP {
               'feed_timestamp': feed_timestamp IS NOT NULL,
               'trip_id': trip_id IS NOT NULL,
               'route_id': route_id IS NOT NULL,
               'direction_id': direction_id IS NOT NULL,
               'start_date': start_date IS NOT NULL,
               'bearing': bearing IS NOT NULL,
               'speed': speed IS NOT NULL,
               'current_status': current_status IS NOT NULL,
               'current_stop_seq': current_stop_seq IS NOT NULL,
               'stop_id': stop_id IS NOT NULL
           })) AS field
    FROM vehicle_positions LEFT JOIN routes USING (route_id)
)
SELECT agency_id, field.key AS field_name, count(*) FILTER (field.value) AS populated,
       count(*) AS total, populated / total AS share
FROM fields GROUP BY agency_id, field_name
