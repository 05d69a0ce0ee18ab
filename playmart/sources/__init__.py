"""Readers and record decoding for JSON sources, stored as directories of files or packed into Parquet."""
