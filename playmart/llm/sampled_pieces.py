"""SentencePiece encoding with sampled segmentations (subword regularization), and lossless decoding."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from playmart.llm.corpus import doc_id
from playmart.llm.piece_lattice import PieceLattice, PieceDecoder
from playmart.llm.tasks import Batches, map_slices, sanitize_text, make_text_udf

# The lattice needs about 200 bytes of memory per byte of text.
_SLICE_SIZE = 1 << 19


class PieceSampler:
    """Sampling tokenizer backed by a ``.model`` file. A lower ``alpha`` gives more varied segmentations."""

    def __init__(self, spark: SparkSession, model_path: str, alpha: float = 0.3):
        self._spark = spark
        self._settings = spark.sparkContext.broadcast(
            (Path(model_path).read_bytes(), alpha)
        )

    def encode(
        self, text_col: str = "text", key_col: str = "doc_id", epoch: int = 0
    ) -> Column:
        """Return the token ids of one sampled segmentation of each text, without truncation.

        Sampling depends only on the text, key and epoch, so it is deterministic across task retries, repartitioning
        and duplicate rows. A null key is treated like any other key. Null or empty text yields an empty array.
        """
        settings = self._settings

        def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            return _get_lattice(*settings.value).sample(
                texts, seeds.to_numpy().view(np.uint64)
            )

        return make_text_udf(self._spark, encode_batch, "array<int>", _SLICE_SIZE)(
            sanitize_text(text_col), _seed(key_col, epoch)
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode the token ids of any segmentation to text. Control ids and null decode to an empty string."""
        settings = self._settings

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _get_decoder(settings.value[0]).decode(id_lists)

        token_ids = coalesce(col(ids_col), array().cast("array<int>"))
        return make_text_udf(self._spark, decode_batch, "binary", _SLICE_SIZE)(
            token_ids
        ).cast("string")

    def encode_checked(self, docs: DataFrame, epoch: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, its ``ids`` as in ``encode``, and whether the round trip is ``lossless``."""
        settings = self._settings

        def encode_and_verify(batches: Batches) -> Batches:
            lattice = _get_lattice(*settings.value)
            decoder = _get_decoder(settings.value[0])
            for batch in batches:
                ids = lattice.sample(
                    batch["text"], batch["seed"].to_numpy().view(np.uint64)
                )
                lossless = pc.equal(
                    decoder.decode(ids), batch["text"].cast(pa.binary())
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
                )

        input_df = docs.select(doc_id(), sanitize_text(), _seed("doc_id", epoch))
        return map_slices(
            input_df,
            encode_and_verify,
            "doc_id bigint, ids array<int>, lossless boolean",
            _SLICE_SIZE,
        )


def _seed(key_col: str, epoch: int) -> Column:
    return xxhash64(lit(epoch), key_col).alias("seed")


@lru_cache(maxsize=1)
def _get_lattice(model_bytes: bytes, alpha: float) -> PieceLattice:
    """Build the lattice once per worker process. It is about 60 times the size of the model file."""
    return PieceLattice(model_bytes, alpha)


@lru_cache(maxsize=1)
def _get_decoder(model_bytes: bytes) -> PieceDecoder:
    return PieceDecoder(model_bytes)
