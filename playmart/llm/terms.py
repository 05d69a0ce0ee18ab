"""Term features for the toxicity models: words, and prefix stems such as ``idiot*`` that match any longer word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.words import split_words

STEM_LENGTHS = range(3, 9)

_NOT_IN_WORDS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TermMatches(NamedTuple):
    """Sparse counts of occurrences (``uses``) and distinct word ``forms`` for each (``text``, ``term``) index pair.

    Also holds each text's total word count and the number of its words that match any term.
    """

    terms: pa.Array
    text: np.ndarray
    term: np.ndarray
    uses: np.ndarray
    forms: np.ndarray
    words_per_text: np.ndarray
    matches_per_text: np.ndarray


def find_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermMatches:
    """Find occurrences of ``terms``, or of all terms if None. Words are split on non-alphanumeric ASCII characters."""
    words = split_words(texts, _NOT_IN_WORDS)
    encoded = words.strings().dictionary_encode()
    candidate_terms = _expand_with_stems(pc.utf8_lower(encoded.dictionary))
    terms = candidate_terms.drop_null().unique() if terms is None else terms
    terms_by_word = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)
    )

    word_idx = encoded.indices.to_numpy()
    is_match = (terms_by_word.max(axis=0) >= 0)[word_idx]
    text_idx = words.text_of()[is_match]
    text_words, counts = np.unique(
        text_idx << 32 | word_idx[is_match], return_counts=True
    )
    term_idx = terms_by_word[:, text_words & 0xFFFFFFFF]
    _, text_word_idx = np.nonzero(term_idx >= 0)
    keys = (text_words[text_word_idx] >> 32) << 32 | term_idx[term_idx >= 0]
    text_terms, text_term_idx, num_forms = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    counts = np.bincount(text_term_idx, counts[text_word_idx], len(text_terms))
    num_matches = np.bincount(text_idx, minlength=len(texts))
    return TermMatches(
        terms,
        text_terms >> 32,
        text_terms & 0xFFFFFFFF,
        counts,
        num_forms,
        words.per_text,
        num_matches,
    )


def term_family(term: str) -> str:
    """Return the prefix that groups a word with its stems and the other words they match."""
    return term[: min(STEM_LENGTHS)]


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length. A stem is null unless the word exceeds that length."""
    word_lengths = pc.utf8_length(words)
    parts = [words]
    for length in STEM_LENGTHS:
        longer_words = pc.if_else(pc.greater(word_lengths, length), words, None)
        parts.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer_words, 0, length), "*", ""
            )
        )
    return pa.concat_arrays(parts)
