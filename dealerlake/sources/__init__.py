"""Landed-table schemas and readers, and Parquet, CSV, JSON-lines and JDBC sources and sinks."""
