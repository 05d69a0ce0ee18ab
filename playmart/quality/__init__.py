"""Data quality checks on the sources, staging tables and star schema, for the team operating the pipeline."""
