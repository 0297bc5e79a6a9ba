"""Jobs that ingest feed responses and uploaded files into the landing zone and raw tables."""
