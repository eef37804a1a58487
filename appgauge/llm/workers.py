"""Helpers for running this package's vectorized code in Spark's Python workers."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from appgauge.execution import ship_package

BLOCK_BYTES = 1 << 19

_HAS_GLIBC = platform.libc_ver()[0] == "glibc"


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive blocks of about ``max_bytes`` without splitting any text.

    Nulls become empty strings. Vectorized code needs many times its input size in memory, so small
    blocks limit peak usage and also fit in the CPU cache.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    for start, end in zip([0, *starts], [*starts, len(texts)]):
        yield texts[start:end]
    release_memory()


def release_memory() -> None:
    """Return freed memory to the operating system.

    Workers are reused across tasks, and Arrow and libc would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if _HAS_GLIBC:
        ctypes.CDLL(None).malloc_trim(0)


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split a text column with `iter_text_blocks` and yield ``(rows, texts)`` for each block."""
    for batch in batches:
        for texts in iter_text_blocks(batch[column], max_bytes):
            yield batch[: len(texts)], texts
            batch = batch[len(texts) :]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from ``func``, which must return one value per text in a block."""
    ship_package(spark)

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])

    return arrow_udf(apply_in_blocks, return_type)
