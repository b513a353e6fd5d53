-- uses: file_records, loadable_snapshots
WITH described AS (
    SELECT source_name, snapshot_date, previous_date, next_date, field['trip_id'] AS trip_id,
           list([field['route_id'], field['service_id'], field['shape_id'], field['trip_headsign']])
               FILTER (file_name = 'trips.txt') AS details,
           list_sort(list(
               [field['stop_sequence'], field['stop_id'],
                field['arrival_time'], field['departure_time']]
           ) FILTER (file_name = 'stop_times.txt')) AS calls
    FROM file_records JOIN loadable_snapshots USING (source_name, snapshot_date)
    WHERE file_name IN ('trips.txt', 'stop_times.txt') GROUP BY ALL
), newer AS (
    SELECT * FROM described WHERE previous_date IS NOT NULL
), older AS (
    SELECT * REPLACE (next_date AS snapshot_date, snapshot_date AS previous_date)
    FROM described WHERE next_date IS NOT NULL
)
SELECT source_name, snapshot_date, trip_id, previous_date,
       CASE WHEN older.details IS NULL THEN 'added' WHEN newer.details IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', newer.details IS DISTINCT FROM older.details, NULL)
           AS details_changed,
       if(change = 'changed', newer.calls IS DISTINCT FROM older.calls, NULL) AS calls_changed
FROM newer FULL JOIN older USING (source_name, snapshot_date, previous_date, trip_id)
WHERE change <> 'changed' OR details_changed OR calls_changed
