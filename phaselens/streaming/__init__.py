"""Structured Streaming versions of the running totals and of raw-slice ingestion."""
