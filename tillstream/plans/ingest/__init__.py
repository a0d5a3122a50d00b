"""Jobs that ingest topic records into typed, archived or deduplicated tables."""
