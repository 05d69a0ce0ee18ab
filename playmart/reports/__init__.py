"""Reports over the star schema. Each takes a ``Star``, derived from raw data or read from a warehouse.

Plays are aggregated and dimensions are deduplicated by key before joining. This avoids skew from popular songs
and inflated counts from duplicate dimension keys.
"""
