"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from appgauge.functions.columns import holds

MAX_CELLS = 1 << 22
MAX_JOINED_CELLS = 1 << 20

# A hash's low bits select a 64-bit cell; the 6-bit field at each offset selects a bit in that cell.
_BIT_FIELDS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes, capped at 32 MiB. Overfilling only adds false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_cells: int = MAX_CELLS) -> BloomFilter:
        """Build the filter on the executors. At most one row per cell is collected."""
        num_cells, cells_df = _build_filter_cells(df, column, max_cells)
        populated_cells = cells_df.toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the unsigned ``hashes`` that may be in the set."""
        cells = self.cells[(hashes & (len(self.cells) - 1)).view(np.int64)]
        matches = np.flatnonzero(cells)
        for offset in _BIT_FIELDS:
            matches = matches[
                (cells[matches] >> ((hashes[matches] >> offset) & 63)) & 1 == 1
            ]
        return matches


def with_may_match(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Add a ``may_match`` flag for whether the hash in ``column`` may be present in ``members``.

    This implements `BloomFilter` in Spark expressions, so false positives are possible but false
    negatives are not. The cells (at most `MAX_JOINED_CELLS`) are broadcast to avoid shuffling ``df``.
    """
    num_cells, cells = _build_filter_cells(members, column, MAX_JOINED_CELLS)
    has_all_bits = col("bits").bitwiseAND(_bit_mask(column)) == _bit_mask(column)
    return (
        df.join(
            broadcast(cells),
            col(column).bitwiseAND(num_cells - 1) == col("cell"),
            "left",
        )
        .withColumn("may_match", holds(has_all_bits))
        .drop("cell", "bits")
    )


def _build_filter_cells(
    df: DataFrame, column: str, max_cells: int
) -> tuple[int, DataFrame]:
    num_cells = 1 << (min(max(4 * df.count(), 1), max_cells) - 1).bit_length()
    cells = df.groupBy(col(column).bitwiseAND(num_cells - 1).alias("cell"))
    return num_cells, cells.agg(bit_or(_bit_mask(column)).alias("bits"))


def _bit_mask(column: str) -> Column:
    bits = (
        expr(f"shiftleft(1L, int(({column} >> {offset}) & 63))")
        for offset in _BIT_FIELDS
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
