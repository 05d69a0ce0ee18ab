import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import context_counts, lm_scoring, mixer_fit, queries
from playmart.llm import context_mixing as mixing
from playmart.llm.words import TokenizedTexts, split_words
from tests.llm.support import documents, random_text
from tests.support import assert_tables_equal, executed_plan, rows, settings

COMMON_BITS = 14
TRAINING_TEXTS = [random_text(seed, 200) for seed in range(60)]


def encode_texts(*texts: str) -> mixing.EncodedTexts:
    return mixing.spell(split_words(pa.array(texts)))


def compute_log_odds(
    encoded: mixing.EncodedTexts, counts: list[mixing.Table]
) -> list[mixing.Table]:
    return [
        mixing.Predictor(table).log_odds(text_counts.grams)
        for table, text_counts in zip(counts, mixing.count_ngrams(encoded))
    ]


def bits_of(
    encoded: mixing.EncodedTexts, counts: list[mixing.Table], mixer: mixing.Mixer
) -> np.ndarray:
    return mixing.compute_code_lengths(
        encoded, compute_log_odds(encoded, counts), mixer
    )


def contexts_before(stream: bytes, position: int) -> list[tuple[int, bytes]]:
    history = (b"\n" * 7 + stream[:position])[-7:]
    return list(
        enumerate(
            [
                history[-1:],
                history[-3:],
                history[-5:],
                history.replace(b"\n", b" ").rpartition(b" ")[2],
            ]
        )
    )


@pytest.fixture(scope="module")
def trained() -> tuple[list[mixing.Table], mixing.Mixer]:
    counts = mixing.count_ngrams(encode_texts(*TRAINING_TEXTS))
    sample = encode_texts(*(random_text(seed, 200) for seed in range(100, 130)))
    return counts, mixing.warm_up_mixer(sample, compute_log_odds(sample, counts))


def test_code_length_matches_causal_reference_coder(trained):
    """The reference coder predicts P(bit = 1) from counts selected by the preceding bits, then observes the bit."""
    prefix_counts = Counter(
        (context, bit, byte >> (7 - bit))
        for stream in (f"{text} \n".encode() for text in TRAINING_TEXTS)
        for position, byte in enumerate(stream)
        for context in contexts_before(stream, position)
        for bit in range(8)
    )
    text, mixer = random_text(7, 130), trained[1]
    encoded = encode_texts(text)
    weights = mixer.weights.reshape(8, -1, 8).astype(float)
    shifts = mixer.shifts.astype(float)
    gates = mixing.extract_ngrams(encoded.windows.flatten())[1]
    expected_bits = 0.0
    for position, byte in enumerate(f"{text} \n".encode()):
        if position % 256 == 0:
            active_weights = weights.copy()
            active_shifts = shifts.copy()
        for bit in range(8):
            prefix_if_one, contexts = byte >> (7 - bit) | 1, contexts_before(
                f"{text} \n".encode(), position
            )
            odds = [
                (prefix_counts[ctx, bit, prefix_if_one] + 0.3)
                / (prefix_counts[ctx, bit, prefix_if_one - 1] + 0.3)
                for ctx in contexts
            ]
            inputs = np.rint(12 * np.log(odds)).clip(-127, 127) / 12
            logit = inputs @ active_weights[gates[position], :, bit]
            bucket = int(np.clip(round(2 * logit), -16, 16))
            error = (byte >> (7 - bit) & 1) - 1 / (
                1 + math.exp(-logit - active_shifts[bit, 16 + bucket])
            )
            expected_bits -= math.log2(1 - abs(error))
            weights[gates[position], :, bit] += 0.002 * error * inputs
            shifts[bit, 16 + bucket] += 0.01 * error
            shifts[bit, 16 - bucket] -= 0.01 * error
    assert bits_of(encoded, *trained)[0] == pytest.approx(expected_bits, rel=1e-4)


def test_contexts_depend_only_on_preceding_bytes():
    words = [b"bako" + bytes([last_byte]) for last_byte in range(33, 256)]
    tokenized = TokenizedTexts(
        np.frombuffer(b"".join(words), np.uint8),
        np.arange(len(words) + 1) * 5,
        np.arange(len(words) + 1),
    )
    ngrams = np.column_stack(
        mixing.extract_ngrams(mixing.spell(tokenized).windows.flatten())[0]
    ).reshape(len(words), 256, -1)
    assert (ngrams[:, :4] == ngrams[0, :4]).all() and (
        ngrams[:, 4] << 8 == ngrams[0, 4] << 8
    ).all()
    gates = mixing.extract_ngrams(encode_texts("ab longerthanseven").windows.flatten())[
        1
    ]
    assert gates[:12].tolist() == [0, 1, 2, 0, 1, 2, 3, 4, 5, 6, 7, 7]


def test_scores_are_independent_of_batching(trained):
    texts = [
        "",
        random_text(1, 700),
        "x" * 247,
        random_text(2, 3),
        *(random_text(seed, 60) for seed in range(20)),
    ]
    unbatched_bits = [bits_of(encode_texts(text), *trained)[0] for text in texts]
    assert bits_of(encode_texts(*texts), *trained).tolist() == unbatched_bits


@pytest.mark.parametrize("size", [0, 1, 200_000])
def test_ngram_hash_table_returns_stored_values_and_reports_missing_keys(size):
    rng = np.random.default_rng(size)
    ngrams = np.unique(rng.integers(0, 1 << 48, 2 * size, np.uint64) << 16)
    table = mixing.Table(ngrams, rng.integers(-(1 << 63), 1 << 63, len(ngrams))).take(
        slice(0, None, 2)
    )
    lookup_keys = np.append(rng.permutation(ngrams), np.uint64(0))
    entries, missing = mixing.NgramHashTable(*table).find(lookup_keys)
    assert entries[:, 1].tolist() == table.look_up(lookup_keys).tolist()
    assert (
        sorted(missing) == np.flatnonzero(~np.isin(lookup_keys, table.grams)).tolist()
    )


def test_odds_index_matches_per_table_lookup(trained):
    encoded = encode_texts(
        "", "nothing like the corpus", random_text(1, 9000), *TRAINING_TEXTS[:20]
    )
    odds = compute_log_odds(encoded, trained[0])
    expected_inputs, expected_gates = mixing.get_mixer_inputs(
        encoded.windows[encoded.real], odds
    )
    parts = (
        [table.take(np.flatnonzero(table.values)[offset::2]) for table in odds]
        for offset in range(2)
    )
    inputs, gates = mixing.OddsIndex(*parts).evidence(
        encoded, np.arange(len(encoded.windows))
    )
    assert (inputs[:, encoded.real].T == expected_inputs).all() and (
        gates[encoded.real] == expected_gates
    ).all()
    assert not inputs[:, ~encoded.real].any()


def test_odds_index_reports_missing_ngrams_and_is_not_mutated_when_extended(trained):
    encoded = encode_texts(
        "", "nothing like the corpus", random_text(1, 9000), *TRAINING_TEXTS[:20]
    )
    odds = compute_log_odds(encoded, trained[0])
    rng = np.random.default_rng(0)
    indexed_masks = [
        (rng.random(len(table.grams)) < 0.7) & (table.values != 0) for table in odds
    ]
    missing_odds = [table.take(~mask) for table, mask in zip(odds, indexed_masks)]
    index = mixing.OddsIndex(
        [table.take(mask) for table, mask in zip(odds, indexed_masks)]
    )
    inputs = index.plus(missing_odds).evidence(
        encoded, np.arange(len(encoded.windows))
    )[0]
    assert (
        inputs[:, encoded.real].T
        == mixing.get_mixer_inputs(encoded.windows[encoded.real], odds)[0]
    ).all()
    assert [table.grams.tolist() for table in index.lacking([encoded])] == [
        table.grams.tolist() for table in missing_odds
    ]


def test_rare_word_join_sorts_only_when_vocabulary_partition_exceeds_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 10)
    docs_df = documents(spark, enumerate(TRAINING_TEXTS))
    model = lm_scoring.train(docs_df, COMMON_BITS)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    }
    with settings(spark, large_input_conf):
        hash_join_df = lm_scoring.score(docs_df, model)
        monkeypatch.setattr(lm_scoring, "TASK_ROWS", 1)
        merge_join_df = lm_scoring.score(docs_df, model)
        assert "Sort [word" not in executed_plan(
            hash_join_df
        ) and "Sort [word" in executed_plan(merge_join_df)
        assert_tables_equal(hash_join_df, merge_join_df)


def test_mixer_adapts_to_out_of_distribution_text(trained):
    reversed_text = random_text(3, 3000)[::-1]
    short_bpb, long_bpb = (
        bits_of(enc, *trained)[0] / enc.lengths[0]
        for enc in (encode_texts(reversed_text[:200]), encode_texts(reversed_text))
    )
    assert long_bpb < 0.8 * short_bpb


@pytest.mark.parametrize(
    "corpus, common_words",
    [("sample_data", 500), ("odd_corpus", 10**6), ("empty_corpus", 500)],
)
def test_base_scores_match_smoothed_unigram_reference(
    spark, request, monkeypatch, corpus, common_words
):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common_words)
    corpus_dir = request.getfixturevalue(corpus)
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*(text or "").encode().lower().split(), b""],
        )
        for doc_id, text in rows(
            pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                in_vocab_count,
                total,
                pytest.approx(base_score),
            )
        )
    actual = sorted(
        rows(queries.language_scores(spark, corpus_dir)), key=lambda row: repr(row[:4])
    )
    assert [row[:6] for row in actual] == sorted(
        expected, key=lambda row: repr(row[:4])
    )
    assert all(
        -math.inf < score < 0 < bits_per_byte for *_, score, bits_per_byte in actual
    )


def test_unseen_texts_rank_by_similarity_to_training_corpus(spark):
    rng = Random(1)
    phrases = [random_text(seed, 6) for seed in range(40)]
    *corpus, fluent = (" ".join(rng.choices(phrases, k=30)) for _ in range(301))
    shuffled = " ".join(rng.sample(fluent.split(), 180))
    noise = " ".join(f"{rng.random():.4f}" for _ in range(180))
    model = lm_scoring.train(documents(spark, enumerate(corpus)), COMMON_BITS)
    scored = (
        lm_scoring.score(documents(spark, enumerate([fluent, shuffled, noise])), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        1.5 * scored[0].bits_per_byte
        < scored[1].bits_per_byte
        < scored[2].bits_per_byte / 1.5
    )
    assert scored[0].score > scored[0].base_score == pytest.approx(scored[1].base_score)


@pytest.mark.parametrize("common_bits", [6, 21])
def test_context_counts_are_exact_regardless_of_broadcast_size(
    spark, monkeypatch, trained, common_bits
):
    monkeypatch.setattr(context_counts, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 5_000)
    model = lm_scoring.train(documents(spark, enumerate(TRAINING_TEXTS)), common_bits)
    assert (
        model.contexts.shards > 5
        and sum(len(table.grams) for table in model.odds) <= 1 << common_bits
    )
    texts = [
        "",
        "nothing like the corpus",
        *(random_text(seed, 200) for seed in range(55, 70)),
    ]
    scored = (
        lm_scoring.score(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = bits_of(encode_texts(*texts), trained[0], model.mixer) * -math.log10(2)
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)


def test_mixer_trains_on_long_texts(spark):
    texts = [random_text(seed, 30_000) for seed in range(6)]
    assert min(len(text.encode()) for text in texts) > 1 << 17
    mixer = lm_scoring.train(documents(spark, enumerate(texts)), COMMON_BITS).mixer
    assert np.isfinite(mixer.weights).all() and not np.allclose(
        mixer.weights, mixing.Mixer().weights
    )


def test_training_examples_use_leave_one_out_counts_for_every_byte(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "SHARD_BYTES", 1_000)
    texts = [*TRAINING_TEXTS[:3], TRAINING_TEXTS[0], "a longerthanseven é"]
    streams = [f"{text} \n".encode() for text in texts]
    observations = [
        (contexts_before(stream, position), byte)
        for stream in streams
        for position, byte in enumerate(stream)
    ]
    prefix_counts = Counter(
        (ctx, bit, byte >> (7 - bit))
        for contexts, byte in observations
        for ctx in contexts
        for bit in range(8)
    )

    def leave_one_out_log_odds(context, bit, byte):
        prefix = byte >> (7 - bit)
        return round(
            12
            * math.log(
                (prefix_counts[context, bit, prefix] - 1 + 0.3)
                / (prefix_counts[context, bit, prefix ^ 1] + 0.3)
            )
        )

    expected = Counter(
        (
            len(contexts[-1][1]),
            *(
                leave_one_out_log_odds(ctx, bit, byte)
                for bit in range(8)
                for ctx in contexts
            ),
        )
        for contexts, byte in observations
    )
    actual = Counter()
    model = lm_scoring.train(documents(spark, enumerate(texts)), COMMON_BITS)
    for gate, inputs, counts in rows(mixer_fit.build_training_examples(model.contexts)):
        for example, count in zip(
            np.frombuffer(inputs, np.int8).reshape(32, -1).T,
            np.frombuffer(counts, np.int64),
        ):
            actual[(gate, *example.tolist())] += count
    assert model.contexts.shards > 1 and actual == expected


def test_mixer_trains_on_single_text(spark):
    text = random_text(1, 2000)
    unseen = encode_texts(random_text(2, 30))
    mixer = lm_scoring.train(documents(spark, [(1, text)]), COMMON_BITS).mixer
    counts = mixing.count_ngrams(encode_texts(text))
    assert bits_of(unseen, counts, mixer) < bits_of(unseen, counts, mixing.Mixer())


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    scored_df = lm_scoring.score(
        documents(spark, [(1, "any text")]),
        lm_scoring.train(documents(spark, []), COMMON_BITS),
    )
    assert rows(scored_df.drop("score")) == [(1, 3, 0, 0.0, pytest.approx(8, abs=1e-4))]
