-- uses: declared_columns
WITH stored (table_name, fields) AS (
    SELECT 'agency', to_json(t) FROM agency t
    UNION ALL SELECT 'routes', to_json(t) FROM routes t
    UNION ALL SELECT 'stops', to_json(t) FROM stops t
    UNION ALL SELECT 'calendar', to_json(t) FROM calendar t
    UNION ALL SELECT 'calendar_dates', to_json(t) FROM calendar_dates t
    UNION ALL SELECT 'shapes', to_json(t) FROM shapes t
    UNION ALL SELECT 'trips', to_json(t) FROM trips t
    UNION ALL SELECT 'stop_times', to_json(t) FROM stop_times t
    UNION ALL SELECT 'vehicle_positions', to_json(t) FROM vehicle_positions t
    UNION ALL SELECT 'ingest_log', to_json(t) FROM ingest_log t
), required (table_name, name, key_place) AS (
    SELECT file_name[:-5], column_name, key_place FROM declared_columns WHERE is_required
    UNION ALL
    SELECT 'vehicle_positions',
           unnest(['ping_id', 'received_at', 'vehicle_id', 'vehicle_lat', 'vehicle_lon']),
           unnest([1])
    UNION ALL
    SELECT 'ingest_log',
           unnest(['ingest_id', 'source_name', 'snapshot_date', 'started_at', 'status']),
           unnest([1])
), keys AS (
    SELECT table_name, list(name ORDER BY key_place) AS names
    FROM required WHERE key_place IS NOT NULL GROUP BY ALL
), links (table_name, name, target) AS (VALUES
    ('routes', 'agency_id', 'agency'),
    ('stops', 'parent_station', 'stops'),
    ('trips', 'route_id', 'routes'),
    ('stop_times', 'trip_id', 'trips'),
    ('stop_times', 'stop_id', 'stops')
), known AS (
    SELECT DISTINCT table_name AS known_in, fields ->> names[1] AS id
    FROM stored JOIN keys USING (table_name)
)
SELECT table_name, 'not_null' AS rule, name AS column_names,
       count(fields) - count(fields ->> name) AS violations
FROM required LEFT JOIN stored USING (table_name) GROUP BY ALL
UNION ALL
SELECT table_name, 'primary_key', array_to_string(names, ', '),
       count(fields)
           - count(DISTINCT [fields ->> name FOR name IN names]) FILTER (fields IS NOT NULL)
FROM keys LEFT JOIN stored USING (table_name) GROUP BY table_name, names
UNION ALL
SELECT table_name, 'foreign_key', name, count(fields ->> name) - count(id)
FROM links
LEFT JOIN stored USING (table_name)
LEFT JOIN known ON known_in = target AND id = (fields ->> name)
GROUP BY ALL
