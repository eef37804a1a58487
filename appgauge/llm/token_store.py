"""ORC storage for token ids, supporting parallel scans and lookups by document id.

A store is a directory with two ORC tables:

- ``tokens`` has one row per document, sorted by ascending id within and across files. Token ids
  are integer arrays, which ORC stores with its integer run-length encoding. Every stripe has a
  row index, with the ``doc_id`` range and a Bloom filter on ``doc_id`` for each row group.
- ``parts`` has one row per ``tokens`` file, with the total token count of all preceding files.
  It is written last, so a partially written store cannot be read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from appgauge.execution import broadcast_if_small, ship_package
from appgauge.llm.tokenization import worker_encoder
from appgauge.llm.words import to_list_array, lengths_to_offsets
from appgauge.llm.workers import iter_row_blocks

_TOKENS_SCHEMA = (
    "doc_id long, part int, offset long, n_tokens long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, tokens_before long"
_BATCH_BYTES = 9 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store at ``path``.

    Null or empty text encodes to just ``end_id``. All rows are written, including duplicates. Null
    ids sort first, and different texts with the same id are ordered by their hash.

    Args:
        tokenizer_path: Path to a `tokenizers` file. It only needs to exist on the driver.
        stripe_bytes: Size of an ORC stripe, the unit of work for a read task.
        index_stride: Rows per index entry, the unit decoded by a lookup. Must be at least 1000.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for rows, texts in iter_row_blocks(batches, "text", _BATCH_BYTES):
            ids, counts = worker_encoder(definition.value).encode(texts, end_id)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "part": np.full(len(texts), partition_id, np.int32),
                    "offset": tokens_written + lengths_to_offsets(counts)[:-1],
                    "n_tokens": counts,
                    "token_ids": to_list_array(ids.view(np.int32), counts),
                }
            )
            tokens_written += len(ids)

    sort_keys = (col("doc_id"), xxhash64("text"))
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # Each row holds a whole document, so the default of 5000 rows can fill several stripes.
        "orc.rows.between.memory.checks": 500,
        "compression": "zstd",
    }
    (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
        )
        # Salt with the source partition id to avoid skew when many rows share a sort key.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**orc_options)
        .orc(f"{path}/tokens")
    )
    totals = sorted(
        _read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_offsets = [*accumulate((total for _, total in totals), initial=0)][:-1]
    parts = pa.table(
        {"part": [part for part, _ in totals], "tokens_before": part_offsets}
    )
    spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.orc(f"{path}/parts")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Spark reads stripes in parallel. ``doc_ids``, like any later filter on ``doc_id``, is pushed
    down to the ORC reader, which skips stripes and row groups using id ranges and Bloom filters.
    """
    tokens = _read_tokens(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    parts = broadcast_if_small(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts"))
    start = (col("tokens_before") + col("offset")).alias("start")
    return tokens.join(parts, "part").select("doc_id", start, "n_tokens", "token_ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
