-- uses: declared_columns, file_headers
WITH found AS (
    SELECT DISTINCT source_name, snapshot_date, file_name, column_name,
           list_position(names, column_name) AS header_position
    FROM (SELECT *, unnest(names) AS column_name FROM file_headers)
), expected AS (
    SELECT * FROM file_headers JOIN declared_columns USING (file_name)
)
SELECT source_name, snapshot_date, file_name, column_name,
       CASE WHEN kind IS NULL THEN 'skipped' WHEN header_position IS NULL THEN 'absent'
            ELSE 'loaded' END AS outcome,
       header_position, coalesce(is_required, false) AS is_required
FROM found FULL JOIN expected USING (source_name, snapshot_date, file_name, column_name)
