"""Composed audit jobs: the whole audit, the report outputs, upload loading and ingestion."""
