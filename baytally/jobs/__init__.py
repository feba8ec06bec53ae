"""Batch jobs that write warehouse tables: ingestion, cleansing, reporting and incremental updates."""
