"""Continuous ingestion and incrementally updated tables, built on Structured Streaming.

Events can arrive arbitrarily late and must still be counted, so a watermark could never evict state.
The queries are therefore stateless and keep their state in warehouse tables. Each micro-batch reads only the
day partitions it affects and shuffles only the relevant rows. Writes are keyed by batch and idempotent, so
replaying a batch after a failure neither loses nor duplicates data.

Each job returns its running query. Without an ``interval``, it processes all available data and then stops.
"""
