"""Readers and writers. Formats and options are parameters; Parquet is the default."""
