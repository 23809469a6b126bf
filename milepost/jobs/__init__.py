"""File-based batch jobs: the three traffic reports, ingestion and table maintenance."""
