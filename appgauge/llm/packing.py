"""Pack documents into training sequences of several context sizes.

Based on hierarchical balance packing (Yao et al., 2025). Documents are hash-partitioned into pools
of bounded size, which also mixes their sources, and each pool is packed independently:

1. Each document is split into as many full maximum-length windows as possible. The remainder is
   assigned to the smallest tier that fits it.
2. Tiers are packed longest first. A window's free space is filled with the best-fitting whole
   documents from the same or smaller tiers, then with a prefix of the shortest one.
3. Sequences with the same tier and similar attention cost form a step, balanced across ranks.

The texts are shuffled once and encoded once. Token ids are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from appgauge.execution import broadcast_if_small, materialize, ship_package
from appgauge.llm.rows import document_key
from appgauge.llm.tokenization import TOKEN_DTYPE, worker_encoder
from appgauge.llm.words import lengths_to_offsets

TIERS = (256, 512, 1024, 2048)

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
        "token_ids": pa.binary(),
    }
)
# Per-row overhead added to the text size, so that very short texts also count toward pool size.
_ROW_BYTES = 256
# Sequence and step ids store the pool id in their high bits, shifted left by this amount.
_POOL_SHIFT = 32
# Use a smaller encoder cache than usual, because the worker also holds a whole pool in memory.
_PIECE_CACHE_SIZE = 400_000


class Piece(NamedTuple):
    """A contiguous span of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(length=length)
        return head, Piece(self.length - length, self.document, self.start + length)


class PackedSequence(NamedTuple):
    """The pieces of one sequence, in order."""

    tier: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost, assuming attention between pieces is masked."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and tokens.

    Every token belongs to exactly one piece, and every sequence fills its tier exactly, except for
    at most one per pool. A null or empty text encodes to just the EOS token. All rows are packed,
    including duplicates and rows with a null id. The result does not depend on how ``docs_df`` is
    partitioned: among equal-length pieces, the last by id and text is placed first, and equal-cost
    sequences keep their packing order.

    Args:
        tokenizer_path: Path to a `tokenizers` file. It only needs to exist on the driver.
        tiers: The context sizes. Each must divide the next larger one.
        ranks: Number of data-parallel devices. Each gets one maximum-length window's worth of
            tokens per step. Only a pool's last step in each tier can be partial and leave ranks idle.
        pool_bytes: Approximate size of the text packed together, which bounds a task's memory.

    Returns:
        ``doc_id`` and ``doc_tokens``; the piece's ``start`` in the document and ``length``; its
        ``sequence_id`` and ``offset`` in that sequence; the sequence's ``tier``, ``step_id`` and
        ``rank``; and ``token_ids``, as little-endian unsigned 32-bit integers.
    """
    tiers = sorted(tiers)
    if (
        not tiers
        or tiers[0] < 1
        or any(larger % smaller for smaller, larger in zip(tiers, tiers[1:]))
    ):
        raise ValueError("Each tier must be positive and divide the next larger one")
    spark = docs_df.sparkSession
    ship_package(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoder = worker_encoder(tokenizer_broadcast.value, _PIECE_CACHE_SIZE)
        token_ids, token_counts = encoder.encode(pool["text"].combine_chunks(), eos_id)
        steps = balance_steps(
            pack_tiers(token_counts.tolist(), tiers), tiers[-1], ranks
        )
        return _build_piece_table(
            steps, key[0].as_py(), pool["doc_id"].to_pylist(), token_ids, token_counts
        )

    # Assign pools to partitions round-robin. Hash partitioning so few large groups would cause skew.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pools = (
        _assign_pools(docs_df, pool_bytes)
        .repartitionById(num_partitions, "pool")
        .groupBy("pool")
    )
    return pools.applyInArrow(pack_pool, from_arrow_schema(_PIECES_SCHEMA))


def _assign_pools(docs_df: DataFrame, pool_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and a hash-assigned ``pool`` for each document."""
    keyed_df = docs_df.select(document_key().alias("key"), col("text").alias("text"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    sizes_df = materialize(
        keyed_df.groupBy("key").agg(
            count("*").alias("copies"), F.sum(row_bytes).alias("weight")
        )
    )
    num_pools = (sizes_df.agg(F.sum("weight")).first()[0] or 0) // pool_bytes + 1
    hot_keys_df = sizes_df.where((col("copies") > 1) & (col("weight") > pool_bytes))
    pool_id = pmod(xxhash64("key", "copy"), lit(num_pools)).cast("int")
    return _salt_duplicates(keyed_df, broadcast_if_small(hot_keys_df)).select(
        col("key.doc_id").cast("long").alias("doc_id"), "text", pool_id.alias("pool")
    )


def _salt_duplicates(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add a ``copy`` salt column to spread out duplicates that would overflow a single pool."""
    df = df.withColumn("copy", lit(0).cast("long"))
    if hot_keys_df.isEmpty():
        return df
    start_salt = col("copy")
    max_salt = col("copies") - 1
    chunk_size = ceil(sqrt("copies"))
    salted_df = (
        df.join(hot_keys_df, "key")
        .distinct()
        .withColumn("copy", explode(sequence(start_salt, max_salt, chunk_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "copy",
            explode(sequence(start_salt, least(start_salt + chunk_size - 1, max_salt))),
        )
    )
    return df.join(hot_keys_df, "key", "left_anti").union(salted_df.select(*df.columns))


def assemble_sequences(pieces_df: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate pieces into one row per training sequence.

    Each row has the sequence's ``token_ids`` padded to its tier, and the ``doc_ids`` and
    ``lengths`` of its pieces, from which the attention mask can be derived.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    sequences_df = pieces_df.groupBy("sequence_id", "tier", "step_id", "rank").agg(
        parts.alias("parts")
    )
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return sequences_df.withColumns(
        {
            "doc_ids": col("parts.doc_id"),
            "lengths": col("parts.length"),
            "token_ids": rpad(token_ids, col("tier") * TOKEN_DTYPE.itemsize, padding),
        }
    ).drop("parts")


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents of the given lengths into windows. ``tiers`` must be in ascending order."""
    max_tier = tiers[-1]
    sequences: list[PackedSequence] = []
    pending: list[Piece] = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        starts = range(0, length - remainder, max_tier)
        sequences += (
            PackedSequence(max_tier, [Piece(max_tier, doc_index, start)])
            for start in starts
        )
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    remaining_tokens = sum(piece.length for piece in pending)
    while pending:
        best_fit_tier = tiers[bisect_left(tiers, pending[-1].length)]
        # Near the end of the pool, fall back to the largest tier the remaining tokens can fill.
        fillable_tier = max(
            (tier for tier in tiers if tier <= remaining_tokens), default=tiers[0]
        )
        tier = min(best_fit_tier, fillable_tier)
        sequences.append(PackedSequence(tier, _fill_window(tier, pending)))
        remaining_tokens -= tier
    return sequences


def _fill_window(capacity: int, pending: list[Piece]) -> list[Piece]:
    """Pop pieces from the sorted ``pending`` list to fill one window, longest fitting piece first."""
    selected = []
    while capacity and pending:
        if num_fitting := bisect_left(pending, (capacity + 1,)):
            piece = pending.pop(num_fitting - 1)
        else:
            piece, remainder = pending.pop(0).cut(capacity)
            insort(pending, remainder)
        selected.append(piece)
        capacity -= piece.length
    return selected


def balance_steps(
    sequences: list[PackedSequence], max_tier: int, ranks: int
) -> list[list[tuple[int, PackedSequence]]]:
    """Group sequences into steps of ``(rank, sequence)``, balancing cost to avoid stragglers."""
    zigzag_ranks = [*range(ranks), *reversed(range(ranks))]
    steps = []
    for tier in sorted({seq.tier for seq in sequences}):
        tier_sequences = sorted(
            (seq for seq in sequences if seq.tier == tier), key=lambda seq: -seq.cost
        )
        batch_size = ranks * (max_tier // tier)
        for start in range(0, len(tier_sequences), batch_size):
            batch = enumerate(tier_sequences[start : start + batch_size])
            steps.append([(zigzag_ranks[i % (2 * ranks)], seq) for i, seq in batch])
    return steps


def _build_piece_table(
    steps: list[list[tuple[int, PackedSequence]]],
    pool_id: int,
    doc_ids: list[int | None],
    token_ids: np.ndarray,
    token_counts: np.ndarray,
) -> pa.Table:
    doc_offsets = lengths_to_offsets(token_counts).tolist()
    doc_tokens = token_counts.tolist()
    sequence_id = base_id = pool_id << _POOL_SHIFT
    rows = []
    # Number steps in random order so that training does not see them sorted by tier and cost.
    for step_id, step_index in enumerate(
        np.random.default_rng(pool_id).permutation(len(steps)), base_id
    ):
        for rank, (tier, pieces) in steps[step_index]:
            offset = 0
            for length, doc_index, start in pieces:
                source_fields = (
                    doc_ids[doc_index],
                    doc_tokens[doc_index],
                    start,
                    length,
                )
                token_bytes = token_ids[doc_offsets[doc_index] + start :][
                    :length
                ].tobytes()
                rows.append(
                    (
                        *source_fields,
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                        rank,
                        token_bytes,
                    )
                )
                offset += length
            sequence_id += 1
    return pa.table([list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA)
