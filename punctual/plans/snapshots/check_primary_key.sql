-- uses: record_fields
WITH keyed AS (
    SELECT source_name, snapshot_date, file_name, line_no,
           list(plain_value ORDER BY key_place) AS parts
    FROM record_fields WHERE key_place IS NOT NULL
    GROUP BY ALL HAVING count(plain_value) = count(*)
)
SELECT source_name, snapshot_date, file_name,
       parts[1] AS key_id, coalesce(parts[2], '') AS key_rest,
       count(*) AS records, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM keyed GROUP BY ALL HAVING records > 1
