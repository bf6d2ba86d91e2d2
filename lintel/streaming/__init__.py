"""Structured Streaming jobs over export files, listing updates, requests and logged scores."""
