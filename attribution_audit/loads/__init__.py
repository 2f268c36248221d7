"""Jobs that ingest raw data and keep stored tables up to date."""
