SELECT source_name, count(*) AS attempts,
       count(*) FILTER (status = 'completed') AS completed,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'started') AS unfinished,
       last(ingest_id ORDER BY started_at, ingest_id) AS last_ingest_id,
       last(status ORDER BY started_at, ingest_id) AS last_status,
       last(ingest_id ORDER BY started_at, ingest_id) FILTER (status = 'completed')
           AS live_ingest_id,
       last(snapshot_date ORDER BY started_at, ingest_id) FILTER (status = 'completed')
           AS live_snapshot_date,
       avg((epoch_us(completed_at) - epoch_us(started_at)) / 1e6)
           FILTER (status = 'completed' AND completed_at >= started_at) AS mean_load_sec
FROM ingest_log GROUP BY source_name
