"""Jobs that write to a warehouse: ingest, load, merge, export and full refresh."""
