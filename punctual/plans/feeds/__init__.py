"""Decoding and ingestion of realtime feed polls."""
