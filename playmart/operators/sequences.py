"""Skew-aware window functions over time-ordered groups that may be too large for one task.

A window partitioned by user or session sends a shared account's whole history to one task, so group sizes are
counted first. Regular groups use a plain window with a single shuffle. Large groups are split into time
slices: almost all of the work happens within each slice, and only a few boundary rows are windowed again to
fill in values across slices. Both paths give the same results as plain window functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    desc,
    expr,
    isnull,
    lead,
    row_number,
    struct,
    when,
    xxhash64,
)

from playmart.functions.epoch import MILLIS_PER_HOUR
from playmart.operators.ranking import add_group_row_number
from playmart.operators.spread import repartition_by_count

# Maximum number of large groups to list in an IN filter. Above this, all groups are sliced.
MAX_LISTED_GROUPS = 1_000

# Target rows per slice. Slices default to one hour and shrink until the busiest hour's slices are about this size.
SLICE_ROWS = 200_000


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by ``time`` (epoch milliseconds), then by ``ties``.

    Keys and times must not be null. Rows with equal keys and sort columns are deduplicated, keeping the
    maximum of each remaining column. Groups with more than ``large_group`` rows are split into time slices.
    """

    keys: Sequence[str]
    time: str = "ts"
    ties: Sequence[str] = ()
    slice_millis: int = MILLIS_PER_HOUR
    large_group: int = 10_000

    def with_next(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next``: a struct of ``columns`` from the next row, or null for a group's last row."""
        return self._with_neighbours(rows, _LeadColumns(columns, ["next"]))

    def with_previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``: a struct of ``columns`` from the previous row, or null for a group's first row."""
        return self._with_neighbours(
            rows, _LeadColumns(columns, ["previous"], backward=True)
        )

    def with_following(
        self, rows: DataFrame, columns: Sequence[str], count: int
    ) -> DataFrame:
        """Add ``following``: an array of structs of ``columns`` from up to ``count`` following rows."""
        lead_names = [f"_ahead_{offset}" for offset in range(count)]
        with_leads = self._with_neighbours(rows, _LeadColumns(columns, lead_names))
        return with_leads.withColumn(
            "following", array_compact(array(*lead_names))
        ).drop(*lead_names)

    def with_position(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group. The input must already be deduplicated."""
        return add_group_row_number(
            rows,
            name,
            self.keys,
            self._slice(self.slice_millis),
            [self.time, *self.ties],
        )

    def _with_neighbours(self, rows: DataFrame, leads: _LeadColumns) -> DataFrame:
        group_hash = xxhash64(*self.keys)
        count, large_groups = self._sizes(rows, group_hash)
        if not large_groups:
            return self._whole(rows, leads, count)
        slice_millis = max(
            self.slice_millis * SLICE_ROWS // max(SLICE_ROWS, *large_groups.values()), 1
        )
        if len(large_groups) > MAX_LISTED_GROUPS:
            return self._sliced(rows, leads, slice_millis)
        is_large = group_hash.isin(*large_groups)
        sliced = self._sliced(rows.filter(is_large), leads, slice_millis)
        return self._whole(rows.filter(~is_large), leads, count).unionByName(sliced)

    def _sizes(self, rows: DataFrame, group_hash: Column) -> tuple[int, dict[int, int]]:
        """Return the total row count and each large group's peak slice size, capped just above ``MAX_LISTED_GROUPS`` groups."""
        slices = rows.groupBy(
            group_hash.alias("group"), self._slice(self.slice_millis)
        ).count()
        groups = slices.groupBy("group").agg(
            F.sum("count").alias("rows"), F.max("count").alias("fullest")
        )
        labeled = groups.withColumn(
            "group", when(col("rows") > self.large_group, col("group"))
        )
        sizes = labeled.rollup("group").agg(
            F.sum("rows").alias("rows"), F.max("fullest").alias("fullest")
        )
        # Two rollup rows have a null group: the grand total, which sorts first, and the subtotal of regular groups.
        largest = (
            sizes.orderBy(desc("fullest"), desc("rows"))
            .limit(MAX_LISTED_GROUPS + 3)
            .collect()
        )
        return largest[0]["rows"] if largest else 0, {
            key: peak for key, _, peak in largest if key is not None
        }

    def _whole(self, rows: DataFrame, leads: _LeadColumns, count: int) -> DataFrame:
        # Spark collapses consecutive repartitions, so only the last shuffle runs.
        deduplicated = self._without_copies(
            repartition_by_count(rows.repartition(*self.keys), self.keys, count)
        )
        return deduplicated.withColumns(leads.over(self._window(leads.backward)))

    def _sliced(
        self, rows: DataFrame, leads: _LeadColumns, slice_millis: int
    ) -> DataFrame:
        # Deduplicate before windowing, since duplicates may be the cause of the skew.
        sliced = self._without_copies(rows).withColumn(
            "_slice", self._slice(slice_millis)
        )
        slice_window = self._window(leads.backward, "_slice")
        with_leads = sliced.withColumns(
            {**leads.over(slice_window), "_position": row_number().over(slice_window)}
        )
        near_start = col("_position") <= len(leads.names)
        near_end = isnull(leads.names[-1])
        # Fill in the missing leads at the end of each slice with a second window over only the boundary rows.
        boundary_rows = with_leads.filter(near_start | near_end).withColumn(
            "_open", near_end
        )
        filled = boundary_rows.withColumns(
            leads.over(self._window(leads.backward))
        ).filter("_open")
        output_cols = [*rows.columns, *leads.names]
        return (
            with_leads.filter(~near_end)
            .select(output_cols)
            .unionByName(filled.select(output_cols))
        )

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        dedup_keys = [*self.keys, self.time, *self.ties]
        max_exprs = [
            F.max(name).alias(name) for name in rows.columns if name not in dedup_keys
        ]
        return (
            rows.groupBy(dedup_keys).agg(*max_exprs).select(rows.columns)
            if max_exprs
            else rows.distinct()
        )

    def _slice(self, millis: int) -> Column:
        return expr(f"`{self.time}` div {millis}")

    def _window(self, backward: bool, *extra_keys: str) -> WindowSpec:
        direction = desc if backward else asc
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(direction, [self.time, *self.ties])
        )


@dataclass(frozen=True)
class _LeadColumns:
    """Lead columns to add: the nth entry of ``names`` holds a struct of ``columns`` from the row at offset n."""

    columns: Sequence[str]
    names: Sequence[str]
    backward: bool = False

    def over(self, window: WindowSpec) -> dict[str, Column]:
        value = struct(*self.columns)
        return {
            name: lead(value, offset).over(window)
            for offset, name in enumerate(self.names, 1)
        }
