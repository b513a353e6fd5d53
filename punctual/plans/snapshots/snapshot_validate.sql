-- uses: declared_columns
WITH present AS (
    SELECT source_name, snapshot_date, list(DISTINCT file_name) AS files,
           (SELECT list(file_name ORDER BY file_no) FROM declared_columns WHERE key_place = 1)
               AS due
    FROM snapshot_lines GROUP BY source_name, snapshot_date
)
SELECT source_name, snapshot_date, list_has_all(files, due) AS is_complete,
       coalesce(array_to_string([name[:-5] FOR name IN due IF name NOT IN files], ', '), '')
           AS missing,
       len([name FOR name IN files IF name NOT IN due]) AS other_files
FROM present
