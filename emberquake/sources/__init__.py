"""Readers and writers: feeds, message topics, CSV archives, Parquet tables and databases."""
