import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from playmart.llm import queries, sharding
from playmart.llm.sharding import SlotMaps
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import assert_tables_equal, executed_plan, rows


def shard_imbalance(assigned_df, num_shards: int) -> float:
    sizes = [size for _, size in rows(assigned_df.groupBy("shard").sum("size"))]
    assert len(sizes) == num_shards
    return (max(sizes) - min(sizes)) * num_shards / sum(sizes)


def records(spark, num_rows: int, text_expr: str = "repeat(string(id), id % 40 + 1)"):
    return sharding.add_size_and_hash(
        spark.range(num_rows).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus", "empty_corpus"])
def test_manifest_covers_all_rows_and_colocates_duplicate_texts(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    manifest = rows(
        queries.shard_manifest(spark, data_dir).select(
            "doc_id", "size", "text_crc32", "shard", "slot"
        )
    )
    input_rows = rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in input_rows)
    expected = Counter(
        (doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded
    )
    assert Counter(row[:3] for row in manifest) == expected
    positions_by_shard = defaultdict(list)
    for *_, shard, position in manifest:
        positions_by_shard[shard].append(position)
    assert all(
        0 <= shard < 40 and sorted(positions) == list(range(len(positions)))
        for shard, positions in positions_by_shard.items()
    )
    assert len({row[1:4] for row in manifest}) == len({row[1:3] for row in manifest})


def test_shards_are_balanced_by_byte_size(spark, sample_data):
    assert shard_imbalance(queries.shard_manifest(spark, sample_data), 40) < 0.01


def test_hot_key_is_spread_across_shards_without_shuffle(spark, tmp_path):
    skewed_df = records(
        spark, 30_000, "IF(id % 3 = 0, repeat('same', 30), repeat(string(id), 20))"
    )
    layout = SlotMaps(spark, str(tmp_path)).rebalance(skewed_df, 40)
    assert (
        len(layout.scattered) == 1
        and shard_imbalance(layout.assign(skewed_df), 40) < 0.01
    )
    assert "Exchange" not in executed_plan(layout.assign(skewed_df))


def test_rebalancing_moves_few_slots_and_keeps_every_version(spark, tmp_path):
    initial_df = records(spark, 20_000)
    larger_df = records(spark, 24_000)
    steps = [
        (initial_df, 10),
        (initial_df, 10),
        (initial_df, 11),
        (larger_df, 11),
        (larger_df, 10),
    ]
    layouts = [
        SlotMaps(spark, str(tmp_path), slots=2000).rebalance(*step) for step in steps
    ]
    assert SlotMaps(spark, str(tmp_path)).versions() == layouts
    assert [layout.version for layout in layouts] == [1, 2, 3, 4, 5]
    move_counts = [
        len(current.moved_since(previous))
        for previous, current in zip(layouts, layouts[1:])
    ]
    assert (
        move_counts[0] == 0
        and 0 < move_counts[1] <= 2000 / 11
        and move_counts[2] < 50
        and move_counts[3] < 2000 / 9
    )
    assert all(
        shard_imbalance(layout.assign(df), num_shards) < 0.01
        for layout, (df, num_shards) in zip(layouts, steps)
    )


def test_shard_position_preserves_columns_and_is_independent_of_partitioning(
    spark, tmp_path
):
    hashed_df = sharding.add_size_and_hash(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assigned_df = (
        SlotMaps(spark, str(tmp_path)).rebalance(hashed_df, 3).assign(hashed_df)
    )
    numbered_df = sharding.add_shard_position(assigned_df)
    assert numbered_df.columns == [*assigned_df.columns, "position"]
    assert_tables_equal(
        sharding.add_shard_position(assigned_df.repartition(5)), numbered_df
    )
