"""Data sources and sinks: table schemas, Parquet and CSV readers, and table storage."""
