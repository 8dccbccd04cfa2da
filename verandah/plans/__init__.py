"""Batch jobs that ingest the feeds and load the bronze, silver and gold tables."""
