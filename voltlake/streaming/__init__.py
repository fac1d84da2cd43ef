"""Structured Streaming variants of ingestion and hourly aggregation."""
