WITH objects AS MATERIALIZED (
    SELECT * FROM ingest_log WHERE status = 'completed' AND try(json_type(row_counts)) = 'OBJECT'
)
SELECT *, row_counts::JSON::MAP(VARCHAR, BIGINT) AS counts FROM objects
WHERE list_has_all(['BIGINT', 'UBIGINT'], json_type(row_counts, '$.*'))
