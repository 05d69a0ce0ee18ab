"""Helpers for running NumPy code on text in Spark tasks, using size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from playmart.llm.corpus import text_or_empty
from playmart.storage.filesystem import FileSystem
from playmart.storage.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Working memory scales with this or with the longest text, whichever is larger. Texts are never split or truncated.
SLICE_BYTES = 1 << 20

# Per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 512

# One eighth of Spark's default, because several copies of each batch are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_ARCHIVE = "playmart-tasks.zip"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def slice_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``slice_bytes`` each. List arrays are sized by element count."""
    lengths = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    end_offsets = np.cumsum(lengths.to_numpy().astype(np.int64) + _ROW_BYTES)
    start_rows = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    ]


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing batches by the byte size of their ``text`` column."""
    prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        return func(
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["text"], slice_bytes)
        )

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its arguments, sized by the first (text) argument."""
    prepare_session(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        release_memory()
        results = [
            func(*(column[rows] for column in columns))
            for rows in slice_by_size(columns[0], slice_bytes)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, result_type)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size unless it is already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise retain the peak allocation of each workload."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/{_ARCHIVE}"
    FileSystem(spark, path).write_new(path, buffer.getvalue())
    sc.addPyFile(path)
