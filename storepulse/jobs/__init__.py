"""Batch jobs that ingest deliveries of raw log lines and keep stored tables up to date."""
