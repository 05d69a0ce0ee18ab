"""Vectorized word tokenization and hashing for batches of texts, avoiding a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and text ``t`` has words ``firsts[t]:firsts[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.per_text)

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        data = pa.py_buffer(self.data)
        return pa.StringArray.from_buffers(len(self.offsets) - 1, offsets, data)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and processes."""
        encoded = self.strings().dictionary_encode()
        data, offsets = text_bytes(encoded.dictionary)
        bytes_with_position = (
            positions_within_runs(np.diff(offsets)) << 8 | data
        ).view(np.uint64)
        sums = np.add.reduceat(mix64(bytes_with_position + GOLDEN_GAMMA), offsets[:-1])
        return mix64(sums)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts on ASCII separators and lowercase A-Z. The texts must not be null."""
    data, text_offsets = text_bytes(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(
        raw_bytes.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return TokenizedTexts(
        word_bytes,
        lengths_to_offsets(ends - starts + 1),
        np.searchsorted(starts, text_offsets),
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
