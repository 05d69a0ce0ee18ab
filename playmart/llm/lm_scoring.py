"""Score documents with a context-mixing model of the corpus, using an add-one unigram model as the baseline.

Both models use exact counts over all training texts. The context counts and vocabulary grow with the corpus, so they
stay distributed: only their most frequent entries are broadcast, and the rest are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from playmart.llm import context_mixing as mixing
from playmart.llm.context_counts import (
    MESSAGE_SCHEMA,
    ContextCounts,
    partition_by_shard,
    messages_to_arrow,
    merge_by_context,
    deserialize_messages,
)
from playmart.llm.corpus import doc_id
from playmart.llm.mixer_fit import fit_mixer
from playmart.llm.tasks import (
    Batches,
    map_slices,
    release_memory,
    slice_by_size,
    sanitize_text,
)
from playmart.llm.words import TokenizedTexts, lengths_to_offsets, split_words
from playmart.operators.joins import lookup_join
from playmart.operators.spread import TASK_ROWS
from playmart.storage.scratch import materialize

# Limits on the broadcast vocabulary: number of words and bytes per word.
COMMON_WORDS, _COMMON_WORD_BYTES = 1 << 18, 32

# Larger slices contain more repetition for a task to exploit; these sizes need about 150 MB of memory each.
_WORD_SLICE_BYTES = 8 << 20
_GRAM_SLICE_BYTES = 4 << 20
_BIT_SLICE_BYTES = 1 << 20

# Texts are scored in blocks of about this size. Each block requests the odds of its rare n-grams once.
BLOCK_BYTES, _TEXT_OVERHEAD_BYTES = 6 << 20, 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds each training ``word`` and its ``count``.

    ``tokens`` and ``kinds`` are the total and distinct token counts, both including the end-of-text token.
    ``odds`` covers the most frequent n-grams in ``contexts``, and ``common`` holds the most frequent words.
    """

    contexts: ContextCounts
    odds: list[mixing.Table]
    mixer: mixing.Mixer
    vocabulary: DataFrame
    common: pa.RecordBatch
    texts: int
    tokens: int
    kinds: int


@dataclass
class _BroadcastModel:
    """The broadcast part of a model. Workers cache it between tasks, so each builds the ``index`` only once."""

    odds: list[mixing.Table]
    mixer: mixing.Mixer
    common: pa.RecordBatch

    @cached_property
    def index(self) -> mixing.OddsIndex:
        release_memory()
        return mixing.OddsIndex(self.odds)


def train(docs: DataFrame, common_bits: int = 21) -> LanguageModel:
    """Train on the word and context counts of every row's full text, including duplicates. Null text counts as empty.

    Up to ``1 << common_bits`` n-grams are broadcast, at 16 bytes each; this limit does not affect scores. The mixer's
    initial state is also fitted on every byte of these texts.
    """
    texts = docs.select(sanitize_text())
    vocabulary = materialize(_count_words(texts))
    # Word frequency histogram with one bucket per power of two.
    histogram = vocabulary.groupBy(floor(log2("count")).alias("level")).agg(
        count("*").alias("kinds"),
        F.sum("count").alias("tokens"),
        F.sum(col("count") * (octet_length("word") + 1)).alias("bytes"),
    )
    histogram, num_texts = histogram.collect(), texts.count()
    vocab_size, num_tokens, num_bytes = (
        sum(row[name] for row in histogram) for name in ("kinds", "tokens", "bytes")
    )

    counts = ContextCounts.of(texts, num_bytes)
    odds = counts.commonest_odds(1 << common_bits)
    mixer = fit_mixer(counts)
    common = _select_common_words(
        vocabulary, {row["level"]: row["kinds"] for row in histogram}
    )
    return LanguageModel(
        counts,
        odds,
        mixer,
        vocabulary,
        common,
        num_texts,
        num_tokens + num_texts,
        vocab_size + (num_texts > 0),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the likelihood of each row's full text. Lower ``bits_per_byte`` means closer to the training data.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` (log10 probabilities under the
    unigram and mixing models) and ``bits_per_byte``.

    A null or blank text has only the end-of-text token. All rows are returned, including duplicates and null ids;
    other columns are ignored. A model trained on an empty corpus gives a base score of 0 and eight bits per byte.
    """
    scored = _score_text_blocks(docs.select(doc_id(), sanitize_text()), model)
    scored = materialize(
        scored.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )

    matched = lookup_join(
        scored.select("row", explode("rare").alias("word")),
        _joinable(model),
        "word",
        "inner",
    )
    rare_stats = matched.groupBy("row").agg(
        count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    num_tokens = col("words") + 1
    log_counts = (
        col("log_counts") + coalesce("logs", lit(0.0)) + math.log10(model.texts + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (
            col("words")
            - col("n_rare")
            + coalesce("known", lit(0))
            + int(model.texts > 0)
        ).alias("n_known"),
        (log_counts - num_tokens * math.log10(model.tokens + model.kinds + 1)).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("bytes")).alias("bits_per_byte"),
    )


def _joinable(model: LanguageModel) -> DataFrame:
    """Return the vocabulary, hinted for a shuffle hash join to avoid a sort if each partition fits in memory."""
    partitions = int(
        model.vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        model.vocabulary.hint("shuffle_hash")
        if model.kinds <= partitions * TASK_ROWS
        else model.vocabulary
    )


def _score_text_blocks(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's ``bits`` and ``bytes`` under the mixing model, plus the ``_look_up_common_words`` columns."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        _BroadcastModel(model.odds, model.mixer, model.common)
    )
    shards = model.contexts.shards

    def request_missing_odds(block):
        text = block["text"].combine_chunks()
        sequences = (
            mixing.spell(split_words(text[part]))
            for part in slice_by_size(text, _GRAM_SLICE_BYTES)
        )
        return messages_to_arrow(
            partition_by_shard(
                broadcast_model.value.index.lacking(sequences),
                shards,
                block["block"][0].as_py(),
            )
        )

    def score_block(block, responses):
        # Sort by length: texts are scored in vectorised batches, which take the fewest steps when lengths are similar.
        block = block.take(pc.sort_indices(pc.binary_length(block["text"])))
        local_model = broadcast_model.value
        text = block["text"].combine_chunks()
        odds = local_model.index.plus(
            merge_by_context(deserialize_messages([responses]))
        )
        words = [
            split_words(text[part]) for part in slice_by_size(text, _BIT_SLICE_BYTES)
        ]
        bits = []
        lengths = []
        for sequence in map(mixing.spell, words):
            bits.append(mixing.compute_code_lengths(sequence, odds, local_model.mixer))
            lengths.append(sequence.lengths)
        columns = {
            "doc_id": block["doc_id"],
            "bits": np.concatenate(bits),
            "bytes": np.concatenate(lengths),
        }
        return pa.table(columns | _look_up_common_words(words, local_model.common))

    [total_bytes] = texts.agg(
        F.sum(octet_length("text").cast("bigint") + _TEXT_OVERHEAD_BYTES)
    ).first()
    num_blocks = (total_bytes or 0) // BLOCK_BYTES + 1
    bucketed = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    )
    # Set the partition count explicitly, as blocks are compute-heavy for their size. Both passes reuse one shuffle.
    blocks = bucketed.repartition(num_blocks, "block").groupBy("block")
    responses = model.contexts.answer(
        blocks.applyInArrow(request_missing_odds, MESSAGE_SCHEMA)
    )
    schema = "doc_id bigint, bits double, bytes bigint, words bigint, log_counts double, rare array<string>"
    return blocks.cogroup(
        responses.repartition(num_blocks, "to").groupBy("to")
    ).applyInArrow(score_block, schema)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                split_words(batch["text"]).strings().value_counts().flatten(),
                ["word", "count"],
            )

    partial_counts = map_slices(
        texts, count_per_batch, "word string, count bigint", _WORD_SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_common_words(
    vocabulary: DataFrame, bucket_sizes: dict[int, int]
) -> pa.RecordBatch:
    """Collect the words from as many of the top frequency buckets as fit within the broadcast limits."""
    min_bucket = 0
    while (
        sum(size for bucket, size in bucket_sizes.items() if bucket >= min_bucket)
        > COMMON_WORDS
    ):
        min_bucket += 1
    common = vocabulary.filter(
        (log2("count") >= min_bucket) & (octet_length("word") <= _COMMON_WORD_BYTES)
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in common.columns], common.column_names
    )


def _look_up_common_words(parts: list[TokenizedTexts], common: pa.RecordBatch) -> dict:
    """Return each text's word count, the sum of log10(count + 1) over its common words, and its remaining words."""
    words_per_text = np.concatenate([words.per_text for words in parts])
    strings = pa.concat_arrays([words.strings() for words in parts])
    text_indices = np.repeat(np.arange(len(words_per_text)), words_per_text)
    counts = (
        common["count"]
        .take(pc.index_in(strings, common["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts == 0
    rare_offsets = lengths_to_offsets(
        np.bincount(text_indices[is_rare], minlength=len(words_per_text))
    )
    return {
        "words": words_per_text,
        "log_counts": np.bincount(
            text_indices, np.log10(counts + 1), len(words_per_text)
        ).astype(np.float64),
        "rare": pa.ListArray.from_arrays(rare_offsets, strings.filter(is_rare)),
    }
