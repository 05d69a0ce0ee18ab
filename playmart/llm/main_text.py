"""Extract the main text of web pages with a recurrent block labeller.

The labeller is trained on a bounded sample and takes a few kilobytes. Extraction runs in one pass without a shuffle.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, xxhash64

from playmart.llm import lstm
from playmart.llm.markup import Page
from playmart.llm.page_examples import (
    KNOWN_MARKUP_TOKENS,
    Example,
    SyntheticPageGenerator,
    self_labelled,
)
from playmart.llm.selection import bounded_sample
from playmart.llm.tasks import sanitize_text, make_text_udf
from playmart.llm.words import lengths_to_offsets, positions_within_runs, split_words
from playmart.storage.scratch import materialize

_MARKS, _WORD_BUCKETS = 192, 128

# For longer pages, each training step uses a random chunk of up to this many blocks.
_BLOCKS_PER_SEQUENCE = 300

_LAYOUTS, _STEPS, _PAGES_PER_STEP = 2000, 400, 32
_SLICE_BYTES = 1 << 19

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BlockLabeller:
    """A main-text classifier. ``marks`` maps each known markup token to a bit flag; unknown tokens are ignored.

    Training used the words of ``real_pages`` pages, and the markup of the ``marked_pages`` that tag their article.
    """

    marks: dict[str, int]
    weights: lstm.Weights
    real_pages: int
    marked_pages: int

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        html: str = "html",
        sample_pages: int = 500,
        seed: int = 0,
        sample_bytes: int = 64 << 20,
    ) -> BlockLabeller:
        """Train on about ``sample_pages`` pages and synthetic pages built from their words. ``pages`` may be empty.

        Pages are sampled in random order, without truncation, until their total size reaches ``sample_bytes``.
        """
        sample = bounded_sample(pages.select(sanitize_text(html)), "text", sample_pages)
        sample = materialize(
            sample.withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
        )
        page_sizes = sample.select("draw", "size").toArrow().sort_by("draw")
        selected_hashes = (
            page_sizes["draw"]
            .filter(
                lengths_to_offsets(page_sizes["size"].to_numpy())[:-1] < sample_bytes
            )
            .to_pylist()
        )
        sources = (
            sample.filter(col("draw").isin(selected_hashes))
            .toArrow()["text"]
            .to_pylist()
        )
        labeller = cls.from_pages([Page(source) for source in sorted(sources)], seed)
        level = logging.INFO if labeller.marked_pages else logging.WARNING
        _log.log(
            level,
            "Trained on %d real pages, of which %d mark their article",
            len(sources),
            labeller.marked_pages,
        )
        return labeller

    @classmethod
    def from_pages(cls, pages: Sequence[Page], seed: int = 0) -> BlockLabeller:
        words = [
            word
            for page in pages
            for block in page.blocks
            for word in block.text.split()
        ]
        page_generator = SyntheticPageGenerator(words, Random(seed))
        labelled = list(filter(None, map(self_labelled, pages)))
        examples = [*labelled, *(page_generator.draw() for _ in range(_LAYOUTS))]
        token_counts = Counter(
            token
            for page, _ in examples
            for element in page.elements
            for token in element.marks
        )
        ranked_tokens = dict.fromkeys(
            [*KNOWN_MARKUP_TOKENS, *(token for token, _ in token_counts.most_common())]
        )
        token_flags = {
            token: 1 << bit for bit, token in zip(range(_MARKS), ranked_tokens)
        }
        rng = np.random.default_rng(seed)
        return cls(
            token_flags,
            lstm.fit(
                _generate_training_batches(examples, token_flags, rng), _STEPS, rng
            ),
            len(pages),
            len(labelled),
        )

    def main_text(self, spark: SparkSession, html: str = "html") -> Column:
        """Return a column with the main-text blocks of each full page, in order and joined by line feeds.

        Character references are decoded, and whitespace and line breaks within a block collapse to single spaces. A
        page that is null, empty or has no main text yields an empty string. Malformed HTML gets best-effort parsing.
        """
        return make_text_udf(spark, self.extract, "string", _SLICE_BYTES)(
            sanitize_text(html)
        )

    def extract(self, sources: pa.Array) -> pa.Array:
        pages = [Page(source) for source in sources.to_pylist()]
        main_blocks = (
            compress(page.blocks, is_main)
            for page, is_main in zip(pages, self.label(pages))
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    def label(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return a boolean mask of the main-text blocks for each page."""
        inputs = _build_inputs(pages, self.marks)
        return np.split(
            lstm.log_odds(self.weights, inputs) > 0,
            lengths_to_offsets(inputs.lengths)[1:-1],
        )


def _build_inputs(
    pages: Sequence[Page], token_flags: dict[str, int]
) -> lstm.InputBatch:
    blocks = [block for page in pages for block in page.blocks]
    path_masks = b"".join(
        mask.to_bytes(_MARKS // 8, "little")
        for page in pages
        for mask in page.inherited(token_flags)
    )
    words = split_words(pa.array([block.text for block in blocks], pa.string()))
    flat_indices = words.text_of() * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    term_freqs = np.zeros((len(blocks), _WORD_BUCKETS), np.float32)
    np.add.at(
        term_freqs.ravel(),
        flat_indices,
        np.repeat(1 / words.per_text, words.per_text).astype(np.float32),
    )
    numeric_features = [
        np.log(words.per_text) / 3,
        [block.link_share for block in blocks],
        list(_parent_change_flags(pages)),
    ]
    return lstm.InputBatch(
        np.unpackbits(np.frombuffer(path_masks, np.uint8)).reshape(-1, _MARKS),
        term_freqs,
        np.column_stack(numeric_features).astype(np.float32),
        np.array([len(page.blocks) for page in pages]),
    )


def _parent_change_flags(pages: Sequence[Page]) -> Iterator[bool]:
    """Yield whether each block's element has a different parent from the previous block's."""
    for page in pages:
        parents = [page.elements[block.element].parent for block in page.blocks]
        yield from (
            parent != prev_parent
            for parent, prev_parent in zip(parents, [None, *parents])
        )


def _generate_training_batches(
    examples: Sequence[Example], token_flags: dict[str, int], rng: np.random.Generator
):
    """Yield batches indefinitely, masking the words of half the blocks so that unusual text can't outweigh markup."""
    inputs = _build_inputs([page for page, _ in examples], token_flags)
    labels = np.concatenate([labels for _, labels in examples]).astype(np.float32)
    page_offsets = lengths_to_offsets(inputs.lengths)
    [chunk_rng] = rng.spawn(1)
    while True:
        page_indices = rng.choice(len(examples), _PAGES_PER_STEP)
        num_chunks = np.maximum(
            -(-inputs.lengths[page_indices] // _BLOCKS_PER_SEQUENCE), 1
        )
        chunk_starts = chunk_rng.integers(num_chunks) * _BLOCKS_PER_SEQUENCE
        lengths = np.minimum(
            inputs.lengths[page_indices] - chunk_starts, _BLOCKS_PER_SEQUENCE
        )
        rows = np.repeat(
            page_offsets[page_indices] + chunk_starts, lengths
        ) + positions_within_runs(lengths)
        keep_mask = rng.random((len(rows), 1)) < 0.5
        yield lstm.InputBatch(
            inputs.marks[rows],
            inputs.words[rows] * keep_mask,
            inputs.measures[rows],
            lengths,
        ), labels[rows]
