"""An exact edit-distance join that avoids comparing all pairs.

Of any ``k + 1`` segments of a string, at least one is unchanged after ``k`` edits and stays near its original
position. Segments therefore serve as blocking keys, and the distance is computed only for pairs that share one.
See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

Long strings are split into more segments, and only the rarest are indexed. Otherwise templated strings, such
as the titles of a series, would all match on their common part. If a key is still hot, the shared segment is
removed from both sides and the remainders are segmented again, since they are also within ``k`` edits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from playmart.operators.joins import lookup_join, salted_join, union_all
from playmart.operators.ranking import top_per_group
from playmart.storage.scratch import materialize

# Minimum segment length for long strings. Segments grow as needed to stay within MAX_SEGMENTS.
SEGMENT_LENGTH = 6
MAX_SEGMENTS = 16

# A blocking key is hot if it produces more than this many pairs per string that has it.
PAIRS_PER_TEXT = 16

# Probe strings per salt bucket, for hot keys whose strings are too short to segment again.
_TILE_SIZE = 256


def fuzzy_join(
    probe_df: DataFrame,
    index_df: DataFrame,
    join_keys: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Join rows that match exactly on ``join_keys`` and whose ``text`` is within ``max_distance`` edits.

    Returns the columns of ``probe_df``, the remaining columns of ``index_df``, and ``distance`` in code points.
    A pair appears once for each way it was matched, so callers should deduplicate or aggregate the result.
    """
    candidates = candidate_pairs(probe_df, index_df, join_keys, text, max_distance)
    with_distance = candidates.withColumn(
        "distance", levenshtein(text, "_other", max_distance)
    )
    extra_columns = [name for name in index_df.columns if name not in probe_df.columns]
    return with_distance.filter("distance >= 0").select(
        *probe_df.columns, *extra_columns, "distance"
    )


def candidate_pairs(
    probe_df: DataFrame,
    index_df: DataFrame,
    join_keys: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Generate the candidate pairs for ``fuzzy_join`` to verify, with the index-side text as ``_other``."""
    index_df = index_df.withColumnRenamed(text, "_other")
    key, results = [*join_keys, "_group"], []

    def project_sides(
        probes: DataFrame, index: DataFrame, *extra: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        return probes.select(*probe_df.columns, "_group", *extra), index.select(
            *index_df.columns, "_group", *extra
        )

    def join_sides(probes: DataFrame, index: DataFrame) -> DataFrame:
        probes, index = project_sides(probes, index)
        return probes.join(index, key)

    # ``_group`` is a hash of the segments removed so far, and ``_rest`` is the remaining text.
    left = probe_df.withColumns({"_group": lit(0), "_rest": col(text)})
    right = index_df.withColumns({"_group": lit(0), "_rest": col("_other")})
    while True:
        sides = _add_blocking_key(
            _build_probe_segments(left, "_rest", max_distance)
        ), _add_blocking_key(_build_index_segments(right, join_keys, max_distance + 1))
        hot_keys = materialize(_find_hot_keys(*sides, key))
        if hot_keys.isEmpty():
            return union_all([*results, join_sides(*sides)]).drop("_group")
        results.append(
            join_sides(
                *(lookup_join(side, hot_keys, key, "left_anti") for side in sides)
            )
        )
        skewed = [
            materialize(lookup_join(side, hot_keys, key, "inner")) for side in sides
        ]
        is_short = col("_length") <= max_distance
        short_sides = project_sides(
            *(side.filter(is_short) for side in skewed), "_sought"
        )
        results.append(
            salted_join(
                *short_sides, [*key, "_sought"], col("_sought") / _TILE_SIZE, text
            ).drop("_sought")
        )
        remainder = expr(
            "overlay(_rest PLACING '' FROM _start + 1 FOR length(_piece)) AS _rest"
        )
        left, right = (
            side.distinct()
            for side in project_sides(
                *(side.filter(~is_short) for side in skewed), remainder
            )
        )


def _add_blocking_key(segments: DataFrame) -> DataFrame:
    return segments.withColumn(
        "_group", xxhash64("_group", "_length", "_segment", "_piece")
    )


def _find_hot_keys(probes: DataFrame, index: DataFrame, key: list[str]) -> DataFrame:
    """Return the hot keys, each with its probe-side row count as ``_sought``."""
    combined = probes.select(*key, lit(True).alias("is_sought")).union(
        index.select(*key, lit(False))
    )
    counts = combined.groupBy(key).agg(
        count_if("is_sought").alias("_sought"), F.count("*").alias("_texts")
    )
    return counts.filter(
        f"double(_sought) * (_texts - _sought) > {PAIRS_PER_TEXT} * _texts"
    ).drop("_texts")


def _build_index_segments(
    index_df: DataFrame, join_keys: Sequence[str], num_segments: int
) -> DataFrame:
    """Return the ``num_segments`` rarest segments of each index-side string."""
    segment_key = [*join_keys, "_group", "_length", "_segment", "_piece"]
    with_length = index_df.selectExpr("*", "length(_rest) AS _length", "0 AS _shift")
    segments = _explode_segments(with_length, "_rest", num_segments)
    prunable = segments.filter(col("_segments") > num_segments).distinct()
    with_counts = lookup_join(
        prunable,
        prunable.groupBy(segment_key).agg(F.count("*").alias("_texts")),
        segment_key,
    )
    rarest = top_per_group(
        with_counts, with_length.columns, ["_texts", "_segment"], num_segments
    ).select(segments.columns)
    return materialize(
        segments.filter(col("_segments") == num_segments).unionByName(rarest)
    )


def _build_probe_segments(
    probe_df: DataFrame, text: str, max_distance: int
) -> DataFrame:
    """Generate each probe substring that could be an unedited segment of a matching string of some ``_length``."""
    shifts = range(-max_distance, max_distance + 1)
    # Possible length changes in the probe string before and after the unedited segment.
    shift_structs = ", ".join(
        f"struct({before}, {after})"
        for before in shifts
        for after in shifts
        if abs(before) + abs(after) <= max_distance
    )
    shifted = probe_df.selectExpr(
        "*", f"inline(array({shift_structs})) AS (_shift, _after)"
    )
    with_length = shifted.withColumn(
        "_length", length(text) - col("_shift") - col("_after")
    ).filter("_length >= 0")
    # When all segments are indexed, some unedited segment has no more edits than segments on each side of it.
    in_bounds = f"abs(_shift) <= _segment AND abs(_after) <= {max_distance} - _segment"
    return _explode_segments(with_length, text, max_distance + 1).filter(
        f"_segments > {max_distance + 1} OR ({in_bounds})"
    )


def _explode_segments(rows: DataFrame, text: str, min_segments: int) -> DataFrame:
    """Emit one row per ``_segment`` of a string of ``_length``.

    ``_piece`` is the substring of ``text`` at the segment's position, offset by ``_shift``.
    """
    start = "int(_length * _segment div _segments)"
    end = "int(_length * (_segment + 1) div _segments)"
    count = (
        f"greatest(least(_length div {SEGMENT_LENGTH}, {MAX_SEGMENTS}), {min_segments})"
    )
    return (
        rows.selectExpr("*", f"{count} AS _segments")
        .selectExpr("*", "explode(sequence(0, _segments - 1)) AS _segment")
        .selectExpr("*", f"{start} + _shift AS _start")
        .filter("_start >= 0")
        .selectExpr("*", f"substring(`{text}`, _start + 1, {end} - {start}) AS _piece")
    )
