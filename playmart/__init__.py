"""A song-play warehouse on Spark that builds a star schema and reports from JSON logs and song files."""

__version__ = "0.1.0"
