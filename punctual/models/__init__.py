"""Models trained on historical pings."""
