"""Sources and sinks: table scans, JSON ingest, schema conforming and Parquet writers."""
