-- uses: file_records, loadable_snapshots
SELECT source_name, field['trip_id'] AS trip_id, field['stop_sequence']::INTEGER AS stop_sequence,
       snapshot_date, field['stop_id'] AS stop_id, field['arrival_time']::INTEGER AS arrival_time,
       field['departure_time']::INTEGER AS departure_time,
       field['timepoint']::SMALLINT AS timepoint,
       field['shape_dist_traveled']::DOUBLE AS shape_dist_traveled,
       field['departure_buffer'] AS departure_buffer
FROM file_records JOIN loadable_snapshots USING (source_name, snapshot_date)
WHERE file_name = 'stop_times.txt' AND next_date IS NULL
