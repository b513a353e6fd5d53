"""Lateness metrics for vehicles, trips and routes."""
