-- uses: csv_scan_stops, loadable_snapshots
WITH numbered AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY source_name, stop_id, stop_name, stop_lat, stop_lon, parent_station
        ORDER BY snapshot_date
    ) AS stretch
    FROM csv_scan_stops JOIN loadable_snapshots USING (source_name, snapshot_date)
)
SELECT source_name, stop_id, min(snapshot_date) AS valid_from,
       last(next_date ORDER BY snapshot_date) AS valid_to,
       stop_name, stop_lat, stop_lon, parent_station
FROM numbered GROUP BY source_name, stop_id, stop_name, stop_lat, stop_lon, parent_station, stretch
