"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that map to their own code point in vocabulary files.
_PRETOKENIZE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteBpe:
    """Encoder that returns the same ids as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.

    Standard byte-level vocabularies use ``tiktoken``, which produces identical ids eight times as fast.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: str) -> np.ndarray:
        if self._fast is None:
            return self._encode_slowly(text)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
            return self._encode_slowly(text)

    def _encode_slowly(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        config = json.loads(self._definition)
        if not _is_tiktoken_compatible(config):
            return None
        non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = (
            (token, rank)
            for token, rank in config["model"]["vocab"].items()
            if token not in added
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in tokens
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added,
        )


def _is_tiktoken_compatible(config: dict) -> bool:
    """Check for a BPE model with no normalizer, standard byte-level pre-tokenization and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or not expected.items() <= pre_tokenizer.items()
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
