"""Jobs that ingest raw feeds into staging, partitioned by load date."""
