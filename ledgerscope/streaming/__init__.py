"""Structured Streaming versions of the audit checks and the upload ingestion."""
