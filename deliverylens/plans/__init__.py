"""The delivery jobs, grouped by layer."""
