"""Sources and sinks: table scans, CSV exports, JSON requests, writers and ingestion."""
