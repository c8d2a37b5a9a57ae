"""Structured Streaming variants of the ingestion and trend jobs."""
