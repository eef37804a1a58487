"""Deterministic shuffling into shards, using a Feistel permutation of the global row numbers.

Row ``r`` of ``n`` maps to position ``p``, which is slot ``p // shards`` of shard ``p % shards``.
The permutation is a function of ``n`` and a seed, so mapping between rows and slots needs no
lookup table in either direction, and a new epoch only needs a new seed. It is implemented
entirely in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from appgauge.execution import materialize
from appgauge.llm.rows import document_key, unique_column_name

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1`` (Black and Rogaway, 2002).

    Each index is a cell in the smallest near-square grid with at least ``size`` cells. Each round
    shifts the cell's row by a hash of its column, and then its column by a hash of its row.
    """

    size: int
    seed: int = 0
    rounds: int = 4

    def forward(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        return self._walk(index, lambda cell: self._network(cell, undo=False))

    def backward(self, position: Column) -> Column:
        """Return the original index that maps to ``position``."""
        return self._walk(position, lambda cell: self._network(cell, undo=True))

    @property
    def _grid(self) -> dict[str, int]:
        n_columns = isqrt(max(self.size - 1, 0)) + 1
        return {"row": max(-(-self.size // n_columns), 1), "column": n_columns}

    def _walk(self, index: Column, step: Callable[[Column], Column]) -> Column:
        """Apply ``step`` repeatedly until the result is below ``size`` (cycle walking).

        No out-of-range cell is visited twice, so their count is an exact bound on the extra steps.
        There are fewer than ``sqrt(size)`` of them, and at most that many rows need a second step.
        """
        n_out_of_range = self._grid["row"] * self._grid["column"] - self.size
        # Two nested loops provide enough steps while keeping the constant in the query plan small.
        loop = array_repeat(lit(0), isqrt(n_out_of_range) + 1)

        def repeat_until_in_range(
            start: Column, func: Callable[[Column], Column]
        ) -> Column:
            return aggregate(
                loop,
                start,
                lambda cell, _: when(cell < self.size, cell).otherwise(func(cell)),
            )

        candidate = step(index.cast("long"))
        fallback = repeat_until_in_range(
            candidate, lambda cell: repeat_until_in_range(cell, step)
        )
        return when(candidate < self.size, candidate).otherwise(fallback)

    def _network(self, index: Column, undo: bool) -> Column:
        grid, sign = self._grid, -1 if undo else 1

        def apply_half_round(cell: Column, step: Column) -> Column:
            def shift_axis(axis: str, other: str) -> Column:
                shift = pmod(
                    xxhash64(lit(self.seed), step, cell[other]), lit(grid[axis])
                )
                return cell.withField(
                    axis, pmod(cell[axis] + sign * shift, lit(grid[axis]))
                )

            return when(step % 2 == 0, shift_axis("row", "column")).otherwise(
                shift_axis("column", "row")
            )

        width = grid["column"]
        return aggregate(
            lit(list(range(2 * self.rounds))[::sign]),
            struct(_div(index, width).alias("row"), (index % width).alias("column")),
            apply_half_round,
            lambda cell: cell["row"] * width + cell["column"],
        )


def add_row_numbers(docs: DataFrame, order: Column) -> tuple[DataFrame, int]:
    """Return ``docs`` with a consecutive, 0-based ``row_number`` in ``order``, and the row count.

    Range partitions are numbered in parallel and materialized so that task retries cannot
    renumber them. Only one count per partition is collected to the driver.
    """
    salt_col = unique_column_name(docs, "origin")
    id_col = unique_column_name(docs, "place")
    indexed = materialize(
        # Salt with the source partition id to avoid skew when many rows share a sort key.
        docs.withColumn(salt_col, spark_partition_id())
        .repartitionByRange(order, col(salt_col))
        .sortWithinPartitions(order)
        .withColumn(id_col, monotonically_increasing_id())
        .drop(salt_col)
    )
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(index, 0) for index in range(max(counts, default=0))),
    ]
    partition_offset = get(from_json(lit(str(offsets)), "array<long>"), partition_id)
    row_number = partition_offset + col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn("row_number", row_number).drop(id_col), sum(
        counts.values()
    )


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, order: Column | None = None
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard row counts differ by at most one.

    Every row gets a unique slot, including duplicates and rows with a null id or text. The result
    does not depend on how ``docs`` is partitioned, except that rows with equal sort keys may
    swap positions.

    Args:
        order: Sort key used to number rows before permuting them. Defaults to id, then text hash.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, n_rows = add_row_numbers(docs, document_key() if order is None else order)
    pos_col = unique_column_name(numbered, "position")
    return (
        numbered.withColumn(
            pos_col, FeistelPermutation(n_rows, seed).forward(col("row_number"))
        )
        .withColumn("shard", (col(pos_col) % shards).cast("int"))
        .withColumn("slot", _div(col(pos_col), shards))
        .drop(pos_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new dataset with one ``shard=N`` directory per shard and files ordered by slot.

    Each task writes a range of slots, so a shard can be far larger than one task could hold.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
