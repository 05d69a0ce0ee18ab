"""A bit-level language model in the style of context-mixing compressors.

An n-gram is a byte together with one of several contexts. The counts of the n-grams that share its context give log
odds for each of its bits. A mixer sums the log odds using weights gated by the position in the word and in the byte,
and an adaptive probability map (APM) refines the sum. Both are updated online while a text is scored. See Mahoney,
"Adaptive Weighing of Context Models for Lossless Data Compression" (2005).

Texts are processed in batches, one chunk at a time. Updates from a chunk take effect from the next chunk, so every
prediction depends only on preceding input, and the probabilities of all texts sum to at most 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from itertools import islice
from typing import NamedTuple

import numpy as np

from playmart.llm.words import GOLDEN_GAMMA, TokenizedTexts, lengths_to_offsets

# The contexts are the last 1, 3 and 5 bytes, and up to the last seven bytes of the current word.
_CONTEXT_ORDERS = (1, 3, 5)
NUM_CONTEXTS = len(_CONTEXT_ORDERS) + 1

_CHUNK_BYTES = 256

# Chunks per batch, batches per lookup and windows per pass, sized to keep the arrays in the CPU cache.
_GROUP = 16
_GROUPS_LOOKED_UP = 64
_WINDOWS_AT_ONCE = 1 << 14

NUM_GATES = 8
_MIXER_RATE, _MAP_RATE = 0.002, 0.01

# Number of APM buckets on each side of zero. Each bucket covers half a unit of log odds.
_MAP_STEPS = 16

# Quantization step for storing log odds as int8, and the smoothing pseudocount added to both outcomes.
ODDS_UNIT, _PRIOR_COUNT = 1 / 12, 0.3

_SPACE, _END = b" \n"
_SPACE_PADDING = np.frombuffer(b" " * 8, "<u8")[0]
_UINT64_MASK = ~np.uint64(0)

# Offset of each chunk's gates within the batch's weights.
_GATE_OFFSETS = np.arange(_GROUP)[:, None] * NUM_GATES

# Offset of each bit's APM buckets within the batch's shifts.
_MAP_OFFSETS = np.tile(
    np.arange(_GROUP * 8, dtype=np.int32).reshape(-1, 1, 8), (1, _CHUNK_BYTES, 1)
) * (2 * _MAP_STEPS + 1)


class EncodedTexts(NamedTuple):
    """Model input: each text as space-terminated words followed by an end marker, padded to whole chunks.

    ``windows`` holds 64 bits per byte: the byte itself in the most significant position, and the seven preceding bytes
    below it. ``real`` is false for padding. Text ``t`` has chunks ``firsts[t]:firsts[t + 1]`` and ``lengths[t]`` bytes.
    """

    windows: np.ndarray
    real: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray


class Table(NamedTuple):
    """Sorted, distinct ``grams`` of one context type, each with its count or packed log odds."""

    grams: np.ndarray = np.empty(0, np.uint64)
    values: np.ndarray = np.empty(0, np.int64)

    def take(self, indexer: np.ndarray | slice) -> Table:
        return Table(self.grams[indexer], self.values[indexer])

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return the value of each n-gram, or 0 if it is not in the table."""
        if not len(self.grams):
            return np.zeros(len(grams), np.int64)
        idx = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return self.values[idx] * (self.grams[idx] == grams)


class NgramHashTable:
    """Multi-level hash table for unsorted lookups, keyed by the unique n-gram in each row's first column.

    Each slot stores one row index. Colliding keys move to further, smaller levels with different hash functions until
    every key has a slot. Lookups compare the stored key with the query, so there are no false positives.
    """

    def __init__(self, grams: np.ndarray, *values: np.ndarray):
        """Build the table. If no ``values`` are given, ``grams`` holds the complete rows and is not copied."""
        self._rows = (
            np.column_stack([grams.view(np.int64), *values]) if values else grams
        )
        self._levels: list[tuple[np.uint64, int, np.ndarray]] = []
        grams, pending = self._rows[:, 0].view(np.uint64), np.arange(
            len(grams), dtype=np.int32
        )
        while len(pending):
            multiplier = np.uint64(
                pow(int(GOLDEN_GAMMA), len(self._levels) + 1, 1 << 64)
            )
            num_bits = max(len(pending).bit_length() + 1, 16)
            slots = np.full(1 << num_bits, -1, np.int32)
            slot_idx = self._slot(grams, multiplier, num_bits)
            slots[slot_idx] = pending
            self._levels.append((multiplier, num_bits, slots))
            collisions = np.flatnonzero(slots.take(slot_idx) != pending)
            grams = grams[collisions]
            pending = pending[collisions]

    def find(self, grams: np.ndarray, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the row for each n-gram and the indices of missing n-grams, whose rows are zero-filled."""
        if level == len(self._levels) or not len(grams):
            return np.zeros((len(grams), self._rows.shape[1]), np.int64), np.arange(
                len(grams)
            )
        multiplier, num_bits, slots = self._levels[level]
        row_idx = slots.take(self._slot(grams, multiplier, num_bits), mode="wrap")
        rows = self._rows.take(row_idx, axis=0, mode="clip")
        mismatches = np.flatnonzero(rows[:, 0] != grams.view(np.int64))
        is_occupied = row_idx.take(mismatches) >= 0
        missing = mismatches.compress(~is_occupied)
        collisions = mismatches.compress(is_occupied)
        next_level_rows, still_missing = self.find(grams.take(collisions), level + 1)
        _put_rows(rows, missing, np.zeros_like(rows[:1]))
        _put_rows(rows, collisions, next_level_rows)
        return rows, np.append(missing, collisions.take(still_missing))

    @staticmethod
    def _slot(grams: np.ndarray, multiplier: np.uint64, num_bits: int) -> np.ndarray:
        slot_idx = grams * multiplier
        slot_idx >>= 64 - num_bits
        return slot_idx.view(np.int64)


class OddsIndex:
    """Index of n-gram log odds across all context types, built once and reused to score many texts.

    A byte's longest n-gram determines all its shorter ones, so one row holds all their log odds. The few bytes without
    such a row fall back to a binary search of each table.
    """

    def __init__(self, *parts: Sequence[Table]):
        """Index the parts, each of which has one table per context type. Parts must not share any n-grams."""
        self._parts, self._rows = (), ()
        for part in parts:
            self._add(part)

    def plus(self, part: Sequence[Table]) -> OddsIndex:
        """Return a copy extended with ``part``, without reindexing the existing parts."""
        extended = copy(self)
        extended._add(part)
        return extended

    def lacking(self, encoded_batches: Iterable[EncodedTexts]) -> list[Table]:
        """Return, per context type, the n-grams of these texts whose log odds are zero or missing from the index."""
        # Rows are sorted by n-gram, so looking them up in sorted order causes few cache misses.
        distinct = (
            _sort_unique(_longest_ngram_per_byte(encoded))
            for encoded in encoded_batches
        )
        blocks = (
            block
            for grams in distinct
            for block in np.array_split(grams, len(grams) // _WINDOWS_AT_ONCE + 1)
        )
        longest = np.concatenate([block.take(self._find(block)[1]) for block in blocks])
        missing = [
            Table(grams, np.zeros(len(grams), np.int64))
            for grams in map(_sort_unique, extract_ngrams(longest)[0])
        ]
        for part in self._parts:
            missing = [
                table.take(indexed.look_up(table.grams) == 0)
                for table, indexed in zip(missing, part)
            ]
        return missing

    def evidence(
        self, encoded: EncodedTexts, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed log odds per context (zero for padding) and the gate for each byte of these chunks."""
        longest, gates = _word_context_ngrams(
            encoded.windows[chunk_ids].ravel(), _CONTEXT_ORDERS[-1]
        )
        (rows, missing), is_valid = self._find(longest), encoded.real[chunk_ids].ravel()
        missing = missing[is_valid[missing]]
        missing = missing[np.argsort(longest[missing])]
        rows[missing, 1:] = self._searched(longest[missing])
        _put_rows(rows, np.flatnonzero(~is_valid), np.zeros_like(rows[:1]))
        return rows.T[1:].copy().reshape(NUM_CONTEXTS, -1, _CHUNK_BYTES), gates.reshape(
            -1, _CHUNK_BYTES
        )

    def _add(self, part: Sequence[Table]) -> None:
        """Index a part, skipping n-grams with any missing log odds because a later part may supply them."""
        self._parts += (part,)
        longest = get_longest_ngrams(part).grams
        rows = np.empty((len(longest), 1 + NUM_CONTEXTS), np.int64)
        num_rows = 0
        for start in range(0, len(longest), _WINDOWS_AT_ONCE):
            grams = longest[start : start + _WINDOWS_AT_ONCE]
            odds = self._searched(grams)
            complete_rows = np.column_stack([grams.view(np.int64), odds]).compress(
                odds.all(axis=1), axis=0
            )
            rows[num_rows : num_rows + len(complete_rows)] = complete_rows
            num_rows += len(complete_rows)
        self._rows += (NgramHashTable(rows[:num_rows]),)

    def _find(self, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run ``NgramHashTable.find`` across all parts."""
        rows, missing = self._rows[0].find(longest)
        for hash_table in self._rows[1:]:
            part_rows, still_missing = hash_table.find(longest.take(missing))
            _put_rows(rows, missing, part_rows)
            missing = missing.take(still_missing)
        return rows, missing

    def _searched(self, longest: np.ndarray) -> np.ndarray:
        return sum(get_mixer_inputs(longest, part)[0] for part in self._parts)


class Mixer(NamedTuple):
    """Parameters learned online: ``weights`` by gate, context and bit, and APM ``shifts`` by bit and bucket."""

    weights: np.ndarray = np.full(
        (NUM_GATES, NUM_CONTEXTS * 8), 1 / NUM_CONTEXTS, np.float32
    )
    shifts: np.ndarray = np.zeros((8, 2 * _MAP_STEPS + 1), np.float32)


def spell(words: TokenizedTexts) -> EncodedTexts:
    word_offsets = words.offsets + np.arange(len(words.offsets))
    lengths = np.diff(word_offsets[words.firsts]) + 1
    # At least seven end markers follow each text, so it cannot leak into the next text's contexts.
    chunk_offsets = lengths_to_offsets((lengths + 6 + _CHUNK_BYTES) // _CHUNK_BYTES)
    size = chunk_offsets[-1] * _CHUNK_BYTES
    remaining = np.repeat(
        lengths + chunk_offsets[:-1] * _CHUNK_BYTES, np.diff(chunk_offsets)
    ) - np.arange(0, size, _CHUNK_BYTES)
    is_valid = np.arange(_CHUNK_BYTES) < remaining[:, None]

    buffer = np.full(size + 7, _END, np.uint8)
    stream = buffer[7:]
    is_word_byte = is_valid.ravel().copy()
    space_idx = (
        word_offsets[1:]
        - 1
        + np.repeat(
            chunk_offsets[:-1] * _CHUNK_BYTES - word_offsets[words.firsts[:-1]],
            words.per_text,
        )
    )
    is_word_byte[space_idx] = is_word_byte[
        chunk_offsets[:-1] * _CHUNK_BYTES + lengths - 1
    ] = False
    stream[space_idx], stream[is_word_byte] = _SPACE, words.data
    return EncodedTexts(
        np.ndarray(is_valid.shape, "<u8", buffer, strides=(_CHUNK_BYTES, 1)),
        is_valid,
        chunk_offsets,
        lengths,
    )


def extract_ngrams(windows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each window's n-gram for every context type, and its byte's position in the word, capped at 7.

    An n-gram is the window with the bytes before the context replaced by spaces, so distinct contexts never share one.
    """
    word_grams, positions = _word_context_ngrams(windows)
    return [
        *(_fixed_order_ngrams(windows, order) for order in _CONTEXT_ORDERS),
        word_grams,
    ], positions


def count_ngrams(encoded: EncodedTexts) -> list[Table]:
    """Count the n-grams in the texts, returning one table per context type."""
    windows = _longest_ngram_per_byte(encoded)
    windows.sort()
    starts = _run_starts(windows)
    windows, counts = windows.take(starts), np.diff(starts, append=len(windows))
    # Truncating n-grams keeps them sorted, so each order is aggregated from the next higher one.
    tables = [Table(windows, counts)]
    for order in reversed(_CONTEXT_ORDERS):
        tables.insert(
            0, _sum_runs(_fixed_order_ngrams(tables[0].grams, order), tables[0].values)
        )
    return [*tables[:-1], summed([_sum_runs(_word_context_ngrams(windows)[0], counts)])]


def get_longest_ngrams(counts: Sequence[Table]) -> Table:
    """Return the n-grams that have the longest context for their byte. Every counted byte has exactly one."""
    fixed_table, word_table = counts[-2:]
    fixed_mask = _word_context_ngrams(fixed_table.grams)[1] < _CONTEXT_ORDERS[-1]
    word_mask = _word_context_ngrams(word_table.grams)[1] >= _CONTEXT_ORDERS[-1]
    return summed([fixed_table.take(fixed_mask), word_table.take(word_mask)])


def summed(tables: Iterable[Table]) -> Table:
    """Merge tables, summing values by n-gram. The inputs do not need to be sorted."""
    grams, values = (np.concatenate(column) for column in zip(Table(), *tables))
    order = np.argsort(grams, kind="stable")
    return _sum_runs(grams[order], values[order])


class Predictor:
    """Computes log odds from counts, which must include either all or none of each context's n-grams."""

    def __init__(self, counts: Table):
        keys = _rotate_context_first(counts.grams)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._totals = lengths_to_offsets(counts.values[order])

    def log_odds(self, grams: np.ndarray, left_out: int = 0) -> Table:
        """Return the log odds of each observed bit of each n-gram's byte, packed into 64 bits; 0 in an unseen context.

        ``left_out`` is subtracted from each n-gram's own count, so 1 gives leave-one-out estimates.
        """
        keys = _rotate_context_first(grams)
        order = np.argsort(keys)
        keys, odds = keys[order], np.empty((len(keys), 8), np.int8)
        low = self._totals[np.searchsorted(self._keys, keys >> 8 << 8)]
        high = self._totals[np.searchsorted(self._keys, keys | 255, "right")]
        for bit_pos in reversed(range(8)):
            middle = self._totals[
                np.searchsorted(self._keys, (keys >> bit_pos | 1) << bit_pos)
            ]
            is_one = (keys >> bit_pos & 1).astype(bool)
            total = high - low
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
            matches = high - low
            scaled_logits = (
                np.log(
                    (matches - left_out + _PRIOR_COUNT)
                    / (total - matches + _PRIOR_COUNT)
                )
                / ODDS_UNIT
            )
            odds[order, 7 - bit_pos] = np.rint(scaled_logits).clip(-127, 127)
        return Table(grams, odds.view(np.int64).ravel())


def compute_code_lengths(
    encoded: EncodedTexts, odds: Sequence[Table] | OddsIndex, initial_mixer: Mixer
) -> np.ndarray:
    """Return each text's code length in bits. Each text gets its own mixer copy, so batching does not affect it."""
    index = odds if isinstance(odds, OddsIndex) else OddsIndex(odds)
    chunk_counts = np.diff(encoded.firsts)
    nats = np.zeros(len(encoded.windows))
    (weights, shifts), batches = _replicate_mixer(
        initial_mixer, len(chunk_counts)
    ), _iter_chunk_batches(encoded.firsts)
    while lookup_batches := list(islice(batches, _GROUPS_LOOKED_UP)):
        inputs, gates = index.evidence(
            encoded, np.concatenate([chunk_ids for _, chunk_ids in lookup_batches])
        )
        for text_slice, chunk_ids in lookup_batches:
            nats[chunk_ids] = _score_and_update_chunks(
                inputs[:, : len(chunk_ids)],
                gates[: len(chunk_ids)],
                weights[:, text_slice],
                shifts[text_slice],
            )
            inputs = inputs[:, len(chunk_ids) :]
            gates = gates[len(chunk_ids) :]
    # Subtract the cost of padding, which has zero log odds and therefore costs eight bits per byte.
    return np.add.reduceat(nats, encoded.firsts[:-1]) / np.log(2) - 8 * (
        chunk_counts * _CHUNK_BYTES - encoded.lengths
    )


def warm_up_mixer(encoded: EncodedTexts, odds: Sequence[Table]) -> Mixer:
    """Train a mixer on all chunks of these texts in shuffled order. The texts should be held out from ``odds``."""
    index, (weights, shifts) = OddsIndex(odds), _replicate_mixer(Mixer(), 1)
    for chunk_ids in np.random.default_rng(0).permutation(encoded.firsts[-1])[:, None]:
        _score_and_update_chunks(*index.evidence(encoded, chunk_ids), weights, shifts)
    return Mixer(weights[:, 0].swapaxes(0, 1).reshape(NUM_GATES, -1), shifts[0])


def get_mixer_inputs(
    windows: np.ndarray, odds: Sequence[Table]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's packed log odds per context, and its gate. Fastest when the windows are nearly sorted."""
    grams_by_context, gates = extract_ngrams(windows)
    return np.column_stack(list(map(_look_up_runs, odds, grams_by_context))), gates


def quantize_log_odds(logits: np.ndarray) -> np.ndarray:
    """Map log odds to APM bucket indices."""
    buckets = 2 * logits
    buckets.clip(-_MAP_STEPS, _MAP_STEPS, out=buckets)
    buckets += _MAP_STEPS + 0.5
    return buckets.astype(np.int32)


def _fixed_order_ngrams(windows: np.ndarray, order: int) -> np.ndarray:
    padding_mask = np.uint64((1 << 56 - 8 * order) - 1)
    grams = windows & ~padding_mask
    grams |= _SPACE_PADDING & padding_mask
    return grams


def _word_context_ngrams(
    windows: np.ndarray, min_order: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's word-context n-gram and its byte's position in the word.

    Contexts shorter than ``min_order`` bytes are extended to that length.
    """
    grams = np.empty(len(windows), np.uint64)
    bit_offsets = np.empty(len(windows), np.uint8)
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        block = slice(start, start + _WINDOWS_AT_ONCE)
        window_bytes = windows[block].view(np.uint8)
        # The float exponent of this bitmask gives its highest set bit, which locates the last preceding separator.
        separators = ((window_bytes == _SPACE) | (window_bytes == _END)).view(
            "<i8"
        ) << 8 | 1
        word_start_bit = (separators.astype(np.float64).view(np.uint64) >> 52) - 1023
        gram_mask = _UINT64_MASK << word_start_bit | _UINT64_MASK << 56 - 8 * min_order
        np.bitwise_xor(
            (windows[block] ^ _SPACE_PADDING) & gram_mask,
            _SPACE_PADDING,
            out=grams[block],
        )
        bit_offsets[block] = word_start_bit
    return grams, 7 - bit_offsets // 8


def _longest_ngram_per_byte(encoded: EncodedTexts) -> np.ndarray:
    """Return the longest n-gram of every non-padding byte."""
    grams = np.empty(encoded.lengths.sum(), np.uint64)
    num_grams = 0
    for start in range(0, len(encoded.windows), _WINDOWS_AT_ONCE // _CHUNK_BYTES):
        chunks = slice(start, start + _WINDOWS_AT_ONCE // _CHUNK_BYTES)
        longest = _word_context_ngrams(
            encoded.windows[chunks][encoded.real[chunks]], _CONTEXT_ORDERS[-1]
        )[0]
        grams[num_grams : num_grams + len(longest)] = longest
        num_grams += len(longest)
    return grams


def _put_rows(rows: np.ndarray, indices: np.ndarray, new_rows: np.ndarray) -> None:
    """Equivalent to ``rows[indices] = new_rows``, but several times faster because each row is copied as one value."""
    row_dtype = np.dtype((np.void, rows.shape[1] * rows.itemsize))
    rows.view(row_dtype).put(indices, new_rows.view(row_dtype))


def _sort_unique(grams: np.ndarray) -> np.ndarray:
    """Sort ``grams`` in place and return the distinct values."""
    grams.sort()
    return grams.take(_run_starts(grams))


def _rotate_context_first(grams: np.ndarray) -> np.ndarray:
    return grams << 8 | grams >> 56


def _run_starts(grams: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(len(grams) > 0, grams[1:] != grams[:-1]))


def _sum_runs(grams: np.ndarray, values: np.ndarray) -> Table:
    ends = np.flatnonzero(np.append(grams[1:] != grams[:-1], len(grams) > 0))
    return Table(grams.take(ends), np.diff(np.cumsum(values).take(ends), prepend=0))


def _iter_chunk_batches(
    chunk_offsets: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches in processing order: a slice of the texts, sorted longest first, and each one's next chunk id."""
    chunk_counts = np.diff(chunk_offsets)
    longest_first = np.argsort(-chunk_counts)
    for batch_start in range(0, len(chunk_counts), _GROUP):
        text_ids = longest_first[batch_start : batch_start + _GROUP]
        starts = chunk_offsets[text_ids]
        steps = np.arange(chunk_counts[text_ids[0]])
        for step, num_active in enumerate(
            np.count_nonzero(chunk_counts[text_ids] > steps[:, None], axis=1).tolist()
        ):
            yield slice(batch_start, batch_start + num_active), starts[
                :num_active
            ] + step


def _look_up_runs(table: Table, grams: np.ndarray) -> np.ndarray:
    """Equivalent to ``Table.look_up``, but searches only once per run of equal n-grams."""
    starts = _run_starts(grams)
    return np.repeat(table.look_up(grams[starts]), np.diff(starts, append=len(grams)))


def _replicate_mixer(mixer: Mixer, num_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Copy the mixer per text, returning weights shaped (context, text, gate, bit) and shifts (text, bit, bucket)."""
    weights = mixer.weights.reshape(1, NUM_GATES, NUM_CONTEXTS, 8).transpose(2, 0, 1, 3)
    return np.repeat(weights, num_texts, axis=1), np.repeat(
        mixer.shifts[None], num_texts, axis=0
    )


def _score_and_update_chunks(
    odds: np.ndarray, gates: np.ndarray, weights: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Compute each chunk's log loss in nats, then apply an in-place gradient step to its own weights and shifts.

    All log odds are in favour of the observed bit. The mixer and APM are odd functions, so this does not leak the
    target. Context is the outermost axis, so every operation runs over long contiguous blocks of memory.
    """
    inputs = (
        odds.view(np.int8).astype(np.float32).reshape(NUM_CONTEXTS, -1, _CHUNK_BYTES, 8)
    )
    weight_idx = gates + _GATE_OFFSETS[: len(gates)]
    terms = (
        (weights * ODDS_UNIT)
        .reshape(NUM_CONTEXTS, -1, 8)
        .take(weight_idx, axis=1, mode="wrap")
    )
    terms *= inputs
    logits = terms[0]
    for term in terms[1:]:
        logits += term

    bucket_idx = (quantize_log_odds(logits) + _MAP_OFFSETS[: len(logits)]).astype(
        np.intp
    )
    logits += shifts.take(bucket_idx, mode="wrap")
    error = np.exp(
        np.negative(logits.clip(-20, 20, out=logits), out=logits), out=logits
    )
    inverse_prob = error + 1
    error /= inverse_prob
    nats = np.log(inverse_prob, out=inverse_prob).reshape(len(logits), -1).sum(axis=1)

    # Use the built-in float32 dtype: ``add.at`` is twenty times slower with the dtype object of an unpickled array.
    bucket_errors = np.zeros(shifts.shape, np.float32)
    np.add.at(
        bucket_errors.reshape(-1), bucket_idx.ravel(), error.ravel().view(np.float32)
    )
    shifts += _MAP_RATE * (bucket_errors - bucket_errors[..., ::-1])
    inputs *= error
    one_hot_gates = (
        gates[:, None] == np.arange(NUM_GATES, dtype=np.uint8)[:, None]
    ).astype(np.float32)
    weights += _MIXER_RATE * ODDS_UNIT * (one_hot_gates @ inputs)
    return nats
