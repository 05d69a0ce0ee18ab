"""Remove boilerplate, defined as lines that occur on many different sites.

Raw line frequency is a poor signal, since one site may repeat a line a million times, so we count distinct sites.
Each line's sites are summarised in a HyperLogLog sketch, merged before and after the shuffle, so even a line on every
site takes only a few kilobytes. Exact counts are computed only for lines whose estimate is close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from playmart.llm.corpus import doc_id, text_or_empty
from playmart.operators.joins import lookup_join, union_all
from playmart.storage.scratch import materialize

MIN_SITES = 10

# A sketch has 2 ** _SKETCH_BITS registers and a relative standard error of 1.04 / sqrt(registers).
_SKETCH_BITS = 12
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)


def get_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one narrow row per non-blank line: its ``doc``, ``position``, ``line`` hash and ``site`` hash."""
    lines = docs.select(
        _doc_key().alias("doc"),
        xxhash64(site).alias("site"),
        posexplode(_split_lines()).alias("position", "text"),
    )
    trimmed = btrim("text", lit(" \t\r"))
    return lines.filter(trimmed != "").select(
        "doc", "position", unhex(md5(trimmed)).alias("line"), "site"
    )


def site_sketches(occurrences: DataFrame) -> DataFrame:
    """Build a ``sketch`` of distinct sites per ``line``. Sketches can be stored and merged with later crawls."""
    return occurrences.groupBy("line").agg(
        hll_sketch_agg("site", _SKETCH_BITS).alias("sketch")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several crawls into one sketch per line."""
    return (
        union_all(sketches).groupBy("line").agg(hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    sketches: DataFrame, occurrences: DataFrame, min_sites: int
) -> DataFrame:
    """Return the ``line`` hashes seen on at least ``min_sites`` sites. ``sketches`` must summarise ``occurrences``.

    The exact count is skipped for estimates at least six standard errors, and two sites, away from the threshold.
    """
    margin = max(1, math.ceil(_SKETCH_ERROR_MARGIN * min_sites))
    estimates = sketches.select("line", hll_sketch_estimate("sketch").alias("sites"))
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_confident = col("sites") > min_sites + margin
    borderline = lookup_join(
        occurrences.select("line", "site"),
        candidates.filter(~is_confident),
        "line",
        "left_semi",
    )
    confirmed = (
        borderline.distinct().groupBy("line").count().filter(col("count") >= min_sites)
    )
    return (
        candidates.filter(is_confident).select("line").union(confirmed.select("line"))
    )


def remove_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``docs`` and add a ``lines_removed`` count.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are kept.
    Every occurrence of a boilerplate line is removed, so a text copied to that many sites ends up empty; run exact
    deduplication first to keep one copy.

    All rows are returned, including duplicates. Null text becomes empty, and null sites count as one site. Other
    columns pass through, except that an existing ``lines_removed`` column is overwritten.
    """
    occurrences = materialize(get_line_occurrences(docs, site))
    boilerplate = find_boilerplate_lines(
        site_sketches(occurrences), occurrences, min_sites
    )
    matches = lookup_join(occurrences.drop("site"), boilerplate, "line", "left_semi")
    removals = matches.groupBy("doc").agg(collect_set("position").alias("positions"))

    joined = docs.join(removals, _doc_key() == removals["doc"], "left")
    positions = removals["positions"]
    cleaned = when(positions.isNull(), text_or_empty()).otherwise(
        _remove_lines(positions)
    )
    num_removed = coalesce(array_size(positions), lit(0))
    return joined.withColumns({"text": cleaned, "lines_removed": num_removed}).drop(
        removals["doc"], positions
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _doc_key() -> Column:
    """Build a join key that distinguishes rows with different text, even if their ids are null or equal."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash"))


def _remove_lines(positions: Column) -> Column:
    """Remove the lines at ``positions`` from the text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # Wrap the split in a single-element array so that it is evaluated once rather than once per line.
    return transform(array(_split_lines()), join_remaining_lines)[0]
