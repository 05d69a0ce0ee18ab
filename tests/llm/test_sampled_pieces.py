import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm import queries
from playmart.llm.corpus import resolve_tokenizer_path
from playmart.llm.piece_lattice import PieceLattice, PieceDecoder
from playmart.llm.sampled_pieces import PieceSampler
from tests.llm.support import documents, random_text
from tests.support import rows


@cache
def vocabulary() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_VOCABULARY)
    )


@cache
def lattice() -> PieceLattice:
    return PieceLattice(vocabulary().serialized_model_proto(), alpha=0.15)


@cache
def speller() -> PieceDecoder:
    return PieceDecoder(vocabulary().serialized_model_proto())


def segmentations(text: str) -> list[tuple[int, ...]]:
    results = [] if text else [()]
    for end in range(1, len(text) + 1):
        prefix_ids = [vocabulary().piece_to_id(text[:end])]
        if vocabulary().is_unknown(prefix_ids[0]):
            prefix_ids = [
                vocabulary().piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            ] * (end == 1)
        results += (
            [(*prefix_ids, *suffix_ids) for suffix_ids in segmentations(text[end:])]
            if prefix_ids
            else []
        )
    return results


@pytest.mark.parametrize("text", ["inert  to", "é\n🛝abc"])
def test_sampled_frequencies_match_segmentation_probabilities(text):
    all_segmentations = segmentations(f" {text}".replace(" ", "▁"))
    num_samples = 60_000
    weights = {
        ids: math.exp(lattice().log_weights[list(ids)].sum())
        for ids in all_segmentations
    }
    observed = Counter(
        map(
            tuple,
            lattice()
            .sample(
                pa.array([text] * num_samples), np.arange(num_samples, dtype=np.uint64)
            )
            .tolist(),
        )
    )
    assert 2 < len(observed) and observed.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) <= 5 * math.sqrt(expected) + 2


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\r\nab<0x41>"), min_size=1, max_size=5))
def test_any_text_round_trips_with_piece_decoder_and_sentencepiece(texts):
    ids = lattice().sample(
        pa.array(texts, pa.string()), np.arange(len(texts), dtype=np.uint64)
    )
    assert speller().decode(ids).cast(pa.string()).to_pylist() == texts
    assert [vocabulary().decode(pieces) for pieces in ids.to_pylist()] == texts
    assert (
        lattice().sample(pa.array(texts[-1:]), np.array([len(texts) - 1], np.uint64))[0]
        == ids[-1]
    )


def test_sampling_depends_on_key_and_epoch_but_not_partitioning(spark):
    sampler = PieceSampler(spark, resolve_tokenizer_path(queries.PIECE_VOCABULARY))
    docs_df = documents(
        spark, [(doc_id, random_text(1, 80)) for doc_id in (1, 2, 3, 3, None)]
    )

    def sample_encodings(num_partitions: int, epoch: int) -> Counter:
        encoded_df = docs_df.repartition(num_partitions).select(
            "doc_id", sampler.encode(epoch=epoch)
        )
        return Counter((doc_id, tuple(ids)) for doc_id, ids in rows(encoded_df))

    baseline = sample_encodings(1, epoch=0)
    assert (
        baseline == sample_encodings(4, epoch=0)
        and len({ids for _, ids in baseline}) == len(baseline) == 4
    )
    assert not baseline & sample_encodings(1, epoch=1)
    validated = rows(
        sampler.encode_checked(docs_df).select("doc_id", "ids", sampler.decode())
    )
    assert (
        Counter(
            (doc_id, tuple(ids))
            for doc_id, ids, text in validated
            if text == random_text(1, 80)
        )
        == baseline
    )


def test_null_and_control_ids_decode_to_empty_string(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, *vocabulary().encode("Two words"), 2],)], "ids array<int>"
    )
    sampler = PieceSampler(spark, resolve_tokenizer_path(queries.PIECE_VOCABULARY))
    assert rows(ids_df.select(sampler.decode())) == [("",), ("",), ("Two words",)]


@pytest.mark.parametrize("corpus", ["sample_data", "odd_corpus", "empty_corpus"])
def test_every_document_round_trips(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    texts = rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    encoded = rows(queries.sampled_segmentations(spark, data_dir))
    decoded = Counter(
        (doc_id, vocabulary().decode(ids), count == len(ids) and lossless)
        for doc_id, ids, count, lossless in encoded
    )
    assert decoded == Counter((doc_id, text or "", True) for doc_id, text in texts)
