"""Readers and writers: parquet tables, CSV extracts, catalog tables, exports."""
