"""Readers with declared schemas and the CSV / Parquet sinks."""
