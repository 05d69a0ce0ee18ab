"""Hash sharding with a fixed number of virtual slots.

Records are hashed into a few thousand slots, and a small persisted map assigns each slot to a shard. Rebalancing for
new data or a different shard count writes a new version of the map; only the reassigned slots need to be rewritten.
Records are hashed by text, so identical texts are co-located in one shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from playmart.llm.corpus import text_or_empty
from playmart.operators.ranking import add_group_row_number
from playmart.storage.filesystem import FileSystem
from playmart.storage.journal import Journal

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16

# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean shard size.
_TOLERANCE = 0.005

# Buckets per shard for row numbering, so that the work can be spread across tasks.
_PARTS_PER_SHARD = 512


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``shard_of`` has one entry per slot.

    ``scattered`` lists skewed slots that exceed the mean shard size, e.g. because a text has millions of duplicates.
    Their records are rehashed by id across all slots.
    """

    version: int
    shards: int
    shard_of: Sequence[int]
    scattered: Sequence[int]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to the output of ``add_size_and_hash``, without a shuffle."""
        slotted_df = records.withColumn(
            "virtual_slot", _slot(len(self.shard_of), self.scattered)
        )
        return slotted_df.withColumn(
            "shard", _int_array(self.shard_of)[col("virtual_slot")]
        )

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots whose shard assignment differs from ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


class SlotMaps:
    """Versioned store of one dataset's slot map. ``slots`` applies to the first version and cannot change later."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = VIRTUAL_SLOTS):
        self._journal = Journal(FileSystem(spark, folder), folder)
        self._slots = slots

    def versions(self) -> list[SlotMap]:
        return [
            SlotMap(entry["number"], **entry["layout"])
            for entry in self._journal.entries()
        ]

    def rebalance(self, records: DataFrame, num_shards: int) -> SlotMap:
        """Persist and return a new version that balances shards by bytes, given the size and hash of every record."""
        if num_shards < 1:
            raise ValueError("There must be at least one shard")
        current = (self.versions() or [SlotMap(0, 0, [-1] * self._slots, [])])[-1]
        slots = len(current.shard_of)
        skewed_slots = current.scattered
        loads = _slot_bytes(records, slots, skewed_slots)
        mean_shard_bytes = sum(loads) / num_shards
        if newly_skewed := {
            slot for slot, load in enumerate(loads) if load > mean_shard_bytes
        }.difference(skewed_slots):
            skewed_slots = sorted(newly_skewed.union(skewed_slots))
            loads = _slot_bytes(records, slots, skewed_slots)
        layout = {
            "shards": num_shards,
            "shard_of": rebalance_slots(loads, current.shard_of, num_shards),
            "scattered": skewed_slots,
        }
        self._journal.record(current.version + 1, layout=layout)
        return SlotMap(current.version + 1, **layout)


def add_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus a fixed overhead) and ``text_hash`` to each record.

    Null text is treated as empty. Like ``assign`` and ``add_shard_position``, this preserves all rows, including
    duplicates and rows with a null id, and overwrites existing columns of the same name.
    """
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "text_hash": xxhash64(text_or_empty())})


def add_shard_position(
    sharded_df: DataFrame, output_col: str = "position"
) -> DataFrame:
    """Add each record's contiguous, zero-based position within its shard, in deterministic pseudorandom order."""
    sort_key = xxhash64("doc_id", "text_hash")
    keyed_df = sharded_df.select(
        "shard", sort_key.alias("draw"), struct("*").alias("record")
    )
    bucket = pmod("draw", lit(_PARTS_PER_SHARD))
    ranked_df = add_group_row_number(
        keyed_df, "number", ["shard"], bucket, ["draw", "record.doc_id"]
    )
    return ranked_df.select(
        col("record").withField(output_col, col("number") - 1).alias("record")
    ).select("record.*")


def rebalance_slots(
    loads: Sequence[int], shard_of: Sequence[int], num_shards: int
) -> list[int]:
    """Return a slot-to-shard assignment that balances shard loads while moving few slots.

    Unassigned slots and slots of removed shards go to the least loaded shard, largest first. Then, until the gaps are
    small, the most loaded shard with a movable slot gives the least loaded one the slot that best closes their gap.
    """
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    shard_loads = [0] * num_shards

    def find_least_loaded_shard() -> int:
        return min(range(num_shards), key=shard_loads.__getitem__)

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].add(slot)
        shard_loads[shard] += loads[slot]

    def find_best_move(target: int) -> tuple[int, int] | None:
        for source in sorted(
            range(num_shards), key=shard_loads.__getitem__, reverse=True
        ):
            gap = shard_loads[source] - shard_loads[target]
            if gap <= tolerance:
                break
            if movable := [
                slot for slot in slots_by_shard[source] if 0 < loads[slot] < gap
            ]:
                return source, min(
                    movable, key=lambda slot: (abs(gap - 2 * loads[slot]), slot)
                )
        return None

    unassigned_slots = []
    for slot, shard in enumerate(shard_of):
        if 0 <= shard < num_shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=loads.__getitem__, reverse=True):
        # Assign empty slots round-robin so that future records are distributed evenly.
        assign_slot(
            slot, find_least_loaded_shard() if loads[slot] else slot % num_shards
        )

    tolerance = _TOLERANCE * sum(loads) / num_shards
    while move := find_best_move(target := find_least_loaded_shard()):
        source, slot = move
        slots_by_shard[source].remove(slot)
        shard_loads[source] -= loads[slot]
        assign_slot(slot, target)
    return [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard in range(num_shards)
            for slot in slots_by_shard[shard]
        )
    ]


def _slot(slots: int, skewed_slots: Sequence[int]) -> Column:
    by_text = pmod("text_hash", lit(slots))
    by_id = pmod(xxhash64("doc_id"), lit(slots))
    return (
        when(by_text.isin(*skewed_slots), by_id).otherwise(by_text).cast("int")
        if skewed_slots
        else by_text.cast("int")
    )


def _slot_bytes(
    records: DataFrame, slots: int, skewed_slots: Sequence[int]
) -> list[int]:
    """Return the total bytes in each slot. Collects at most one row per slot, regardless of input size."""
    bytes_by_slot = dict(
        records.groupBy(_slot(slots, skewed_slots)).agg(F.sum("size")).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(slots)]


def _int_array(values: Sequence[int]) -> Column:
    """Build an array literal from a single string to avoid creating one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
