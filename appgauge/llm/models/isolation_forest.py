"""An isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from appgauge.llm.models.trees import TreeEnsemble

ROWS_PER_TREE = 256


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, num_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble whose leaves store path lengths, normalized by the forest's expected total."""

    trees: TreeEnsemble

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        count: int = 200,
        rows_per_tree: int = ROWS_PER_TREE,
        seed: int = 0,
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(features))
        max_depth = max(sample_size - 1, 1).bit_length()
        trees = TreeEnsemble.unsplit(count, max_depth)
        normalizer = count * max(_average_path_length(sample_size), 1.0)

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            level = node.bit_length() - 1
            nonconstant_features = np.flatnonzero((samples != samples[:1]).any(0))
            if level == max_depth or not len(nonconstant_features):
                leaf = (node << max_depth - level) - (1 << max_depth)
                trees.leaf_value[tree, leaf] = (
                    level + _average_path_length(len(samples))
                ) / normalizer
                return
            feature = trees.feature[tree, node] = nonconstant_features[
                rng.integers(len(nonconstant_features))
            ]
            values = samples[:, feature]
            threshold = trees.threshold[tree, node] = rng.uniform(
                values.min(), values.max()
            )
            build_subtree(tree, 2 * node, samples[values <= threshold])
            build_subtree(tree, 2 * node + 1, samples[values > threshold])

        for tree in range(count):
            build_subtree(
                tree, 1, features[rng.choice(len(features), sample_size, replace=False)]
            )
        return cls(trees)

    def anomaly_scores(self, features: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. An average path length scores 0.5."""
        return 2.0 ** -self.trees.total(features)
