-- uses: record_fields
SELECT source_name, snapshot_date, file_name, line_no,
       map_from_entries(list((column_name, plain_value))) AS field
FROM record_fields GROUP BY ALL
