"""Continuous versions of the catalog jobs, built on Structured Streaming."""
