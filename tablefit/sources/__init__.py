"""Table sources: stored tables, export lines, ingestion."""
