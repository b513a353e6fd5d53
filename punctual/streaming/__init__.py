"""Structured Streaming jobs that keep stored tables up to date as polls and pings arrive."""
