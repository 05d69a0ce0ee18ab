"""A bucketed join over the fact, song and artist tables, which are co-bucketed by artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from playmart.schema import DIM_ARTISTS, DIM_SONGS, FACT_SONGPLAY
from playmart.storage.warehouse import Warehouse

ARTIST_TABLES = (FACT_SONGPLAY, DIM_SONGS, DIM_ARTISTS)

# Maximum stored size of a bucket that a single task will read to avoid a shuffle.
MAX_BUCKET_BYTES = 8 << 30


def compute_artist_totals(
    warehouse: Warehouse, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return the dimension rows of artists that have plays, with each artist's play and song row counts.

    Aggregations and joins run per bucket, with no shuffle. A bucket that a popular artist has made too large for
    one task is read in even splits instead, and only its counts are shuffled.
    """
    tables = [warehouse.table(table) for table in ARTIST_TABLES]
    same_bucket_count = (
        len({table.definition()["buckets"] for table in tables if table.exists()}) == 1
    )
    if not same_bucket_count:
        return _totals(*(table.read_loads() for table in tables))
    skewed = {
        bucket for table in tables for bucket in table.buckets_over(max_bucket_bytes)
    }
    totals = _totals(*(table.read(without_buckets=skewed) for table in tables))
    return (
        totals.union(_totals(*(table.read_loads(buckets=skewed) for table in tables)))
        if skewed
        else totals
    )


def _totals(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    play_counts = plays.groupBy("artist_id").agg(count("*").alias("plays"))
    song_counts = songs.groupBy("artist_id").agg(count("*").alias("song_rows"))
    return (
        artists.join(play_counts, "artist_id")
        .join(song_counts, "artist_id", "left")
        .fillna({"song_rows": 0})
    )
