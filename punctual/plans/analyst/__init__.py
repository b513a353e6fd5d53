"""Spark SQL written by analysts."""
