"""Data sources and sinks: the message broker, Parquet tables and shared scratch storage."""
