"""Jobs that write to tables: ingestion, updates, maintenance, rebuilds and publishing."""
