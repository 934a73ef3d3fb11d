"""Structured Streaming versions of the navigation jobs (totals, rankings, views)."""
