-- uses: declared_columns
SELECT source_name, snapshot_date, file_name, min(line_no) AS header_line_no,
       [regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        FOR name IN split(regexp_replace(arg_min(line_text, line_no), '^\x{FEFF}', ''), ',')
       ] AS names
FROM snapshot_lines WHERE file_name IN (SELECT file_name FROM declared_columns)
GROUP BY source_name, snapshot_date, file_name
