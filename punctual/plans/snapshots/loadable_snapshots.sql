-- uses: snapshot_validate, check_bad_values, check_not_null, check_primary_key, check_foreign_key
WITH loadable AS (
    SELECT source_name, snapshot_date FROM snapshot_validate WHERE is_complete
    EXCEPT SELECT source_name, snapshot_date FROM check_bad_values
    EXCEPT SELECT source_name, snapshot_date FROM check_not_null
    EXCEPT SELECT source_name, snapshot_date FROM check_primary_key
    EXCEPT SELECT source_name, snapshot_date FROM check_foreign_key
)
SELECT *, row_number() OVER dates AS snapshot_no,
       lag(snapshot_date) OVER dates AS previous_date, lead(snapshot_date) OVER dates AS next_date
FROM loadable WINDOW dates AS (PARTITION BY source_name ORDER BY snapshot_date)
