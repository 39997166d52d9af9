"""Jobs that ingest delivered CSV into curated tables and export them back to CSV."""
