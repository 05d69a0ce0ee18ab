"""Entity resolution for artists that may appear under multiple ids in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join


def artist_groups(records: DataFrame) -> DataFrame:
    """Group artist ids connected by shared names, returning each id with its group's minimum id and size.

    Ids that share a name are linked to their minimum id rather than pairwise, so the number of edges stays
    linear even for a common name such as "Various Artists".
    """
    records_with_id = records.filter("artist_id IS NOT NULL")
    name_id_pairs = (
        records_with_id.filter("artist_name != ''")
        .select("artist_name", "artist_id")
        .distinct()
    )
    min_ids = name_id_pairs.groupBy("artist_name").agg(
        F.min("artist_id").alias("anchor")
    )
    edges = lookup_join(name_id_pairs, min_ids, "artist_name", "inner").select(
        "artist_id", "anchor"
    )
    components = connected_components(edges).toDF("artist_id", "root")
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    artist_roots = (
        records_with_id.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
    )
    members = artist_roots.select(
        "artist_id", coalesce("root", "artist_id").alias("group_id")
    )
    return (
        lookup_join(members, group_sizes, "group_id")
        .select("artist_id", "group_id", "group_size")
        .fillna(1)
    )
