"""Batch jobs that ingest responses, update the stored table or publish files."""
