"""Storage layer: Parquet tables with serialized commits and idempotent loads."""
