"""Whole jobs: ingestion, the report job, publication and lake-level queries."""
