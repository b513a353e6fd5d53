"""On-time performance of public transit from GTFS schedules and live feeds, on Spark."""

__version__ = "0.1.0"
