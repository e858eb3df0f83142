"""CSV ingestion into typed tables, with a quarantine for malformed records."""
