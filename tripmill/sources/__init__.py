"""Data sources and sinks: Parquet tables, databases, landing files and shared storage."""
