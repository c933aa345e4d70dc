"""Structured Streaming versions of the load, weather upkeep, reports and scoring."""
