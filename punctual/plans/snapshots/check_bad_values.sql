-- uses: data_lines, record_fields
SELECT source_name, snapshot_date, file_name, line_no, column_name,
       'bad_value' AS problem, raw_value
FROM record_fields WHERE raw_value IS NOT NULL AND plain_value IS NULL
UNION ALL
SELECT source_name, snapshot_date, file_name, line_no, '', 'malformed', NULL
FROM data_lines WHERE NOT is_record
