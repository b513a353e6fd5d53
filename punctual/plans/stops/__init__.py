"""Stop-level service quality metrics."""
