import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import packing, queries
from playmart.llm.bin_plans import best_fit, plan_bins, reduce_by_dominance
from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.corpus import resolve_tokenizer_path
from tests.llm.support import documents, random_text
from tests.support import assert_tables_equal, rows

CAPACITY = 30
given_item_sizes = given(
    st.lists(st.integers(1, CAPACITY) | st.integers(7, 16), max_size=11)
)
many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def size_histogram(sizes) -> np.ndarray:
    return np.bincount(np.array(sizes, np.int64), minlength=CAPACITY + 1)


def expand_bins(plan) -> list[tuple]:
    return [sizes for sizes, bin_count in plan for _ in range(bin_count)]


@cache
def fewest_bins(sizes: tuple, free_space: tuple = ()) -> int:
    if not sizes:
        return len(free_space)
    choices = [
        (*free_space[:i], free - sizes[0], *free_space[i + 1 :])
        for i, free in enumerate((*free_space, CAPACITY))
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@many_examples
@given_item_sizes
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(size_histogram(sizes))
    unpacked = np.repeat(np.arange(CAPACITY + 1), remaining).tolist()
    assert sorted(
        [*unpacked, *(size for items in expand_bins(fixed) for size in items)]
    ) == sorted(sizes)
    assert all(sum(items) <= CAPACITY for items in expand_bins(fixed))
    assert len(expand_bins(fixed)) + fewest_bins(tuple(unpacked[::-1])) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


@many_examples
@given_item_sizes
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes * 3, reverse=True):
        candidates = [load for load in loads if load + size <= CAPACITY]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + size)
    assert sorted(map(sum, expand_bins(best_fit(size_histogram(sizes * 3))))) == sorted(
        loads
    )


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(size_histogram([30, 22, 8, 12, 9, 9]))
    assert expand_bins(fixed) == [(30,), (22, 8), (12, 9, 9)] and not remaining.any()


def test_bin_plan_stays_compact_for_trillions_of_items():
    histogram = {size: 10**9 + size**3 % 10**8 for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    packed_counts = Counter()
    for sizes, bin_count in plan:
        for size in sizes:
            packed_counts[size] += bin_count
    assert packed_counts == histogram and len(plan) < 4096


@pytest.mark.parametrize("vocabulary", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_byte_bpe_ids_match_tokenizers_library(vocabulary):
    characters = [
        chr(code_point) for code_point in (*range(0x3100), *range(0xE000, 0x32000, 37))
    ]
    texts = [
        "",
        "a<|endoftext|> b",
        " " * 1_100_000 + "x",
        "".join(f"a{c}'s 1{c}'t\n\n{c}  {c}" for c in characters),
    ]
    bpe = ByteBpe(resolve_tokenizer_path(vocabulary))
    reference = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    for text in texts:
        assert (
            bpe.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus", "empty_corpus"])
def test_packs_each_token_once_with_near_optimal_sequence_count(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for doc_id, text in rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    ):
        ids = np.array(
            [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    packed = rows(queries.packed_pieces(spark, data_dir))
    seq_lengths = defaultdict(int)
    assert Counter(row[:5] for row in packed) == expected
    for *_, length, _, seq_id, offset in sorted(packed, key=lambda row: row[-1]):
        assert offset == seq_lengths[seq_id] and offset + length <= 1024
        seq_lengths[seq_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths))) and len(
        seq_lengths
    ) <= math.ceil(1.01 * sum(seq_lengths.values()) / 1024)


def test_packing_is_lossless_and_independent_of_partitioning(spark):
    texts = [random_text(seed, 1 + seed % 12) for seed in range(60)]
    docs_df = documents(spark, enumerate(texts))
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    packed_df, repartitioned_df = (
        packing.pack_pieces(
            packing.split_into_pieces(docs_df.repartition(n), path, 64, 50256, True), 64
        )
        for n in (1, 3)
    )
    assert_tables_equal(packed_df.drop("ids"), repartitioned_df.drop("ids"))
    decoded = [
        tokenizer().decode(ids[start:end], skip_special_tokens=False)
        for _, ids, offsets in rows(packing.build_sequences(packed_df))
        for start, end in zip(offsets, [*offsets[1:], None])
    ]
    assert sorted(decoded) == sorted(f"{text}<|endoftext|>" for text in texts)
