"""Sinks: Parquet tables with validation, quarantine, rewrites and JDBC."""
