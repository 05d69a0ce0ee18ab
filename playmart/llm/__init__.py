"""Preparing text for language-model training: extraction, filtering, deduplication, scoring, packing and sharding.

Nothing else in the library depends on this package.
"""
