"""64-bit track keys. The models shuffle these repeatedly and join artist and song names only once, at the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from playmart.schema import TRACK_COLUMNS


def track_key() -> Column:
    """Hash artist and song into a key. Among a billion tracks two may collide; models then treat them as one."""
    return xxhash64(*TRACK_COLUMNS).alias("track")


def track_names(df: DataFrame) -> DataFrame:
    """Build a lookup table of artist and song with one row per ``track`` key."""
    lookup = (
        df.select(TRACK_COLUMNS)
        .distinct()
        .groupBy(track_key())
        .agg(F.min(struct(TRACK_COLUMNS)).alias("names"))
    )
    return lookup.select("track", "names.*")
