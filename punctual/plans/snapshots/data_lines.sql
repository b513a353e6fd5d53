-- A line is well formed if its fields, each with the comma before it, make up the whole of it.
-- uses: file_headers
SELECT source_name, snapshot_date, file_name, line_no, names,
       ',' || regexp_replace(line_text, '\r$', '') AS line,
       regexp_extract_all(line, ',("([^"]|"")*"|[^",]*)') AS pieces,
       array_to_string(pieces, '') = line AND len(pieces) = len(names) AS is_record
FROM snapshot_lines JOIN file_headers USING (source_name, snapshot_date, file_name)
WHERE line_no > header_line_no
