"""Column functions for timestamps, coordinates, polylines and CSV fields."""
