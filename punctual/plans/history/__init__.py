"""Volume, coverage and data quality reports on the raw ping history."""
