"""Streaming jobs that process all available input files."""
