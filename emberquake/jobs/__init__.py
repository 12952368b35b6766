"""Batch jobs that write tables without overwriting or deleting existing data."""
