"""Readers and writers of raw extracts and result tables."""
