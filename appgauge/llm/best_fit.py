"""Pack documents into as few sequences as possible, splitting only those that exceed the capacity.

Texts are tokenized without a shuffle, and bin packing uses only the piece lengths. Pieces are
ranked by length and assigned to pools round-robin, so all pools have the same bounded size and
match the length distribution of the corpus. Each pool is packed by exchanges between its underfull
bins. Bins that remain underfull are redistributed across pools until the packing stops improving.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from appgauge.execution import materialize, ship_package
from appgauge.functions.numbers import zero_if_null
from appgauge.llm.bin_search import improve_packing, assign_placements
from appgauge.llm.packing import assemble_sequences
from appgauge.llm.rows import unique_column_name
from appgauge.llm.sharding import add_row_numbers
from appgauge.llm.tokenization import TOKEN_DTYPE, worker_encoder
from appgauge.llm.words import lengths_to_offsets, concat_ranges
from appgauge.llm.workers import iter_row_blocks
from appgauge.operators.shaping import union_all

CAPACITY = 1024

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "key long, row_number long, length long, sequence_id long, offset long, fill long"
)
_BLOCK_BYTES = 8 << 20
_PIECE_CACHE_SIZE = 400_000
# With many pools, every round eliminates some bin, so the convergence threshold must be relative.
_MIN_GAIN = 0.0005


def pack_whole_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Split documents with `split_documents` and pack the pieces with `place_pieces`."""
    return place_pieces(
        split_documents(docs, tokenizer_path, end_id, capacity), capacity
    )


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds the capacity.

    Only the first piece of a document can be shorter than the capacity. A null or empty text yields
    just ``end_id``. Every row is tokenized, including duplicates and rows with a null id.

    Returns:
        One row per piece, with ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in
        the document, ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_blocks(batches, "text", _BLOCK_BYTES):
            encoder = worker_encoder(tokenizer_definition.value, _PIECE_CACHE_SIZE)
            yield _pieces(rows["doc_id"], *encoder.encode(texts, end_id), capacity)

    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    return rows.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def place_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Lengths must be from 1 to ``capacity``. Pieces in a sequence are contiguous, longest first.
    The result is independent of the input partitioning, except that rows tied on those three
    columns may swap placements. Other columns are passed through at the cost of one shuffle.

    Args:
        pool_pieces: Approximate number of pieces per pool, which bounds memory use per task.
    """
    ship_package(pieces.sparkSession)
    join_key = unique_column_name(pieces, "key")
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, monotonically_increasing_id()
        )
    )
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"A piece's length must be from 1 to {capacity}")
    )
    # Break ties by hash to mix sources within each sequence.
    items = keyed_df.select(
        join_key, validated_length, xxhash64("doc_id", "piece")
    ).toDF("key", "length", "draw")
    ranked_df, _ = add_row_numbers(items, struct("length", "draw"))
    placements = union_all(
        _iter_placements(ranked_df.drop("draw"), capacity, pool_pieces)
    )
    return keyed_df.join(
        placements.toDF(join_key, "sequence_id", "offset"), join_key
    ).drop(join_key)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Assemble the output of `pack_whole_documents` into one training row per ``sequence_id``.

    Each row has ``token_ids`` padded to the capacity, and the pieces' ``doc_ids`` and ``lengths``.
    """
    single_tier = {"tier": lit(capacity), "step_id": lit(0), "rank": lit(0)}
    return assemble_sequences(pieces.withColumns(single_tier), pad_id).drop(
        *single_tier
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_idx = concat_ranges(0 * counts, counts)
    ends = doc_lengths[doc_idx] - capacity * (counts[doc_idx] - 1 - piece_idx)
    starts = np.maximum(ends - capacity, 0)
    offsets = (lengths_to_offsets(ends - starts) * TOKEN_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


def _iter_placements(
    ranked_df: DataFrame, capacity: int, pool_pieces: int
) -> Iterator[DataFrame]:
    """Yield ``key``, ``sequence_id`` and ``offset`` for full-length items, then for each round.

    A sequence's id is the rank of its first piece, which makes it unique.
    """
    rank = col("row_number")
    output_cols = ("key", "sequence_id", "offset")
    singletons = ranked_df.withColumns(
        {"sequence_id": rank, "offset": lit(0).cast("long")}
    )
    yield singletons.filter(col("length") == capacity).select(*output_cols)

    items = singletons.filter(col("length") < capacity)
    partition_key = rank
    num_items = num_bins = items.count()
    is_underfull = col("fill") < capacity
    is_first_piece = col("offset") == 0
    for iteration in count():
        num_pools = max(ceil(num_items / pool_pieces), 1)
        placements = materialize(_pack_pools(items, partition_key, num_pools, capacity))
        num_items, num_tokens, num_underfull, num_bins_after = placements.agg(
            count_if(is_underfull),
            zero_if_null(F.sum(when(is_underfull, col("length")))),
            count_if(is_underfull & is_first_piece),
            count_if(is_first_piece),
        ).first()
        has_converged = num_bins - num_bins_after <= _MIN_GAIN * num_bins
        if (
            num_pools == 1
            or has_converged
            or num_underfull == ceil(num_tokens / capacity)
        ):
            yield placements.select(*output_cols)
            return
        yield placements.filter(~is_underfull).select(*output_cols)
        items = placements.filter(is_underfull)
        num_bins = num_underfull
        partition_key = xxhash64("sequence_id", lit(iteration))


def _pack_pools(
    items: DataFrame, partition_key: Column, num_pools: int, capacity: int
) -> DataFrame:
    """Run the local search on each pool, starting from its current sequence assignments."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row_number")
        lengths = pool["length"].to_numpy()
        ranks = pool["row_number"].to_numpy()
        initial_bins = pool.group_by("sequence_id", use_threads=False).aggregate(
            [("length", "list")]
        )
        bins = improve_packing(initial_bins["length_list"].to_pylist(), capacity)
        bin_ids, offsets, fills = assign_placements(lengths, bins)
        sequence_ids = ranks[offsets == 0][np.argsort(bin_ids[offsets == 0])]
        placements = {
            "sequence_id": sequence_ids[bin_ids],
            "offset": offsets,
            "fill": fills,
        }
        return pa.table(
            {"key": pool["key"], "row_number": ranks, "length": lengths, **placements}
        )

    num_partitions = min(
        num_pools, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pooled_df = items.withColumn(
        "pool", pmod(partition_key, lit(num_pools)).cast("int")
    )
    return (
        pooled_df.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )
