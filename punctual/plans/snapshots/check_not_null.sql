-- uses: record_fields
SELECT source_name, snapshot_date, file_name, column_name,
       count(*) AS null_records, min(line_no) AS first_line_no
FROM record_fields WHERE is_required AND raw_value IS NULL GROUP BY ALL
