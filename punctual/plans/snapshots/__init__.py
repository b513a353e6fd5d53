"""Validation, loading and comparison of raw schedule snapshots."""
