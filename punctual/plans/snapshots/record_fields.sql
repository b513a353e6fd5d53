-- One row per record and declared column; plain_value is null unless the field fits its type.
-- uses: declared_columns, data_lines
WITH bound AS (
    SELECT source_name, snapshot_date, line_no, declared_columns.*,
           pieces[list_position(names, column_name)][2:] AS piece,
           if(prefix(piece, '"'), replace(piece[2:-2], '""', '"'), nullif(piece, '')) AS raw_value,
           trim(raw_value, ' ') AS bare
    FROM data_lines JOIN declared_columns USING (file_name) WHERE is_record
)
SELECT * EXCLUDE (piece, bare),
       CASE WHEN kind = '' THEN raw_value
            WHEN kind = 'int' AND regexp_full_match(bare, '[-+]?\d+')
                 THEN try_cast(bare AS INTEGER)::VARCHAR
            WHEN kind = 'smallint' AND regexp_full_match(bare, '[-+]?\d+')
                 THEN try_cast(bare AS SMALLINT)::VARCHAR
            WHEN kind = 'double'
                 AND regexp_full_match(bare, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE)::VARCHAR
            WHEN kind = 'boolean' AND bare IN ('0', '1') THEN bare
            WHEN kind = 'date' AND regexp_full_match(bare, '\d{8}') AND bare >= '0001'
                 THEN try_strptime(bare, '%Y%m%d')::DATE::VARCHAR
            WHEN kind = 'clock' AND regexp_full_match(bare, '\d{1,3}(:[0-5]\d){2}')
                 THEN epoch(try_cast(bare AS INTERVAL))::INTEGER::VARCHAR
       END AS plain_value
FROM bound
