-- uses: counted_loads
WITH paired AS (
    SELECT *, lag(ingest_id) OVER loads AS previous_ingest_id, lag(counts) OVER loads AS earlier
    FROM counted_loads
    WINDOW loads AS (PARTITION BY source_name ORDER BY started_at, ingest_id)
    QUALIFY previous_ingest_id IS NOT NULL
), named AS (
    SELECT *, unnest(list_distinct(map_keys(counts) || map_keys(earlier))) AS table_name FROM paired
)
SELECT ingest_id, table_name, source_name, previous_ingest_id,
       counts[table_name] AS row_count, earlier[table_name] AS previous_count,
       coalesce(4 * abs(row_count::HUGEINT - previous_count) > previous_count, true) AS is_suspect
FROM named
