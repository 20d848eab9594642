"""End-to-end jobs for file ingestion, delivery merges, model builds and data quality checks."""
