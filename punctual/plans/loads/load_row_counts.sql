-- uses: counted_loads
SELECT ingest_id, source_name, snapshot_date,
       unnest(map_keys(counts)) AS table_name, unnest(map_values(counts)) AS row_count
FROM counted_loads
