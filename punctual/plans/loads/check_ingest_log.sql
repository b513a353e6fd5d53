SELECT ingest_id, 'bad_status' AS problem, source_name, status FROM ingest_log
WHERE status NOT IN ('started', 'completed', 'failed')
UNION ALL
SELECT ingest_id, 'abandoned', source_name, status FROM ingest_log
QUALIFY status = 'started' AND started_at < max(started_at) OVER (PARTITION BY source_name)
UNION ALL
SELECT ingest_id, 'no_counts', source_name, status FROM ingest_log
WHERE status = 'completed' AND row_counts IS NULL
UNION ALL
SELECT ingest_id, 'bad_end', source_name, status FROM ingest_log
WHERE status IN ('completed', 'failed') AND (completed_at IS NULL OR completed_at < started_at)
