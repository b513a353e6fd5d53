"""I/O for Parquet directories, schedule files, feed payloads and stored tables."""
