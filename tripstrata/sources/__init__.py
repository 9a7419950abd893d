"""Readers for landing and lookup files, and the table storage used by all jobs."""
