"""Array-backed complete binary trees, shared by gradient boosting and the isolation forest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored one per array row. The root is node 1; node ``i`` has children ``2i``, ``2i+1``.

    A sample goes right if its feature value exceeds the threshold. An unsplit node has an
    infinite threshold and routes every sample left, so all leaves are at the same depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> TreeEnsemble:
        """Allocate an ensemble with no splits, to be fitted in place."""
        shape = (num_trees, 1 << depth)
        return cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row of ``features``."""
        num_trees, num_leaves = self.leaf_value.shape
        tree_offsets = np.arange(num_trees)[:, None] * num_leaves
        totals = np.zeros(len(features))
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            node = np.ones_like(tree_offsets)
            for _ in range(num_leaves.bit_length() - 1):
                flat_index = tree_offsets + node
                value = batch.take(row_offsets + self.feature.take(flat_index))
                node = 2 * node + (value > self.threshold.take(flat_index))
            totals[start : start + len(batch)] = self.leaf_value.take(
                tree_offsets + node - num_leaves
            ).sum(0)
        return totals
