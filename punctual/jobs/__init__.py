"""Batch jobs that update stored tables. Each can be safely interrupted and rerun."""
