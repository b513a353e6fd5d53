-- uses: record_fields
WITH links (file_name, column_name, target) AS (VALUES
    ('routes.txt', 'agency_id', 'agency.txt'),
    ('stops.txt', 'parent_station', 'stops.txt'),
    ('trips.txt', 'route_id', 'routes.txt'),
    ('stop_times.txt', 'trip_id', 'trips.txt'),
    ('stop_times.txt', 'stop_id', 'stops.txt')
), known AS (
    SELECT source_name, snapshot_date, file_name AS target, raw_value
    FROM record_fields WHERE key_place = 1
)
SELECT source_name, snapshot_date, file_name, column_name, raw_value AS missing_id,
       count(*) AS records, min(line_no) AS first_line_no
FROM record_fields
JOIN links USING (file_name, column_name)
ANTI JOIN known USING (source_name, snapshot_date, target, raw_value)
WHERE raw_value IS NOT NULL GROUP BY ALL
