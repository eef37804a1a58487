"""Link 64-bit fingerprints within a Hamming distance threshold using a binary trie self-join.

The join traverses pairs of trie nodes and prunes a pair as soon as the Hamming distance between
their prefixes exceeds ``budget``. Pruning is ineffective near the root of a single large trie, so
the fingerprints are bucketed first. By the pigeonhole principle, if the bits are split into
``budget + 2`` blocks, similar fingerprints match exactly on at least two. Each combination of two
blocks and their values defines a separate subtrie, and Spark distributes these across tasks. Very
large corpora use three of ``budget + 3`` blocks, and so on, which keeps subtries small without
changing the connected components.

Tasks return spanning forests rather than all pairs: a cluster of ``n`` yields ``n - 1`` edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from appgauge.execution import broadcast_if_small, ship_package

# The join cost per fingerprint grows with the subtrie size.
MEAN_TRIE_SIZE = 256

_PAIRS_PER_BATCH = 1 << 16
_ALL_BITS = np.uint64(2**64 - 1)


def link_similar_fingerprints(
    distinct_df: DataFrame, budget: int, max_trie_size: int
) -> DataFrame:
    """Return edges spanning the connected components of the ``fingerprint`` similarity graph.

    Args:
        distinct_df: Deduplicated fingerprints. The DataFrame is counted and then read twice.
        budget: Maximum Hamming distance between neighbours.
        max_trie_size: Larger subtries are hash-partitioned into slices of about half this size.
            Each pair of slices forms its own trie, so no connections are lost.
    """
    if not 0 <= budget <= 62:
        raise ValueError("The bit budget must be between 0 and 62")
    ship_package(distinct_df.sparkSession)
    masks = array(
        *(lit(mask).cast("long") for mask in _root_masks(budget, distinct_df.count()))
    )
    # Hash collisions are harmless: the colliding subtries are just merged.
    root = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    members = distinct_df.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint", root.alias("root")
    )
    oversized_tries = (
        members.groupBy("root")
        .count()
        .filter(col("count") > max_trie_size)
        .select("root", ceil(2 * col("count") / max_trie_size).alias("slices"))
    )
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    other_slice_id = col("other")
    trie_id = xxhash64(
        "root", least(slice_id, other_slice_id), greatest(slice_id, other_slice_id)
    )
    return (
        members.join(broadcast_if_small(oversized_tries), "root", "left")
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .filter((slice_id != other_slice_id) | (num_slices == 1))
        .select(trie_id.alias("trie"), "fingerprint")
        .repartition("trie")
        .sortWithinPartitions("trie")
        .mapInArrow(partial(_link_tries, budget), "fingerprint long, neighbour long")
    )


def _root_masks(budget: int, num_fingerprints: int) -> list[int]:
    """Return a signed bit mask for each block combination that similar fingerprints may share."""
    count = budget + 2
    while count < 64 and num_fingerprints > MEAN_TRIE_SIZE * 2 ** (
        64 * (count - budget) / count
    ):
        count += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, count)) for block in range(count)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, count - budget)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _link_tries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each trie in a partition sorted by trie, buffering tries that span batches."""
    trie_ids = np.empty(0, np.int64)
    keys = np.empty(0, np.uint64)
    for batch in batches:
        trie_ids = np.concatenate([trie_ids, batch["trie"].to_numpy()])
        keys = np.concatenate([keys, batch["fingerprint"].to_numpy().view(np.uint64)])
        if last_trie_start := np.searchsorted(trie_ids, trie_ids[-1]):
            yield Tries(
                trie_ids[:last_trie_start], keys[:last_trie_start]
            ).spanning_links(budget)
            trie_ids = trie_ids[last_trie_start:]
            keys = keys[last_trie_start:]
    if len(trie_ids):
        yield Tries(trie_ids, keys).spanning_links(budget)


class Tries:
    """Array-backed, path-compressed binary tries. Each node covers a range of the sorted keys.

    Attributes:
        first, last: Indexes of each node's smallest and largest key. Root nodes are stored first.
        open_bits: Mask of the low bits not fixed by each node's prefix; zero for a leaf.
        zero_child: Index of each node's left child. The right child is at the next index.
    """

    def __init__(self, trie_ids: np.ndarray, keys: np.ndarray):
        order = np.lexsort((keys, trie_ids))
        trie_ids, self.keys = trie_ids[order], keys[order]
        first = np.flatnonzero(np.concatenate([[True], trie_ids[1:] != trie_ids[:-1]]))
        last = np.append(first[1:], len(keys)) - 1
        self.roots = np.arange(len(first))
        levels = []
        while len(first):
            open_bits = _smear_bits(self.keys[first] ^ self.keys[last])
            levels.append((first, last, open_bits))
            is_internal = open_bits > 0
            first = first[is_internal]
            last = last[is_internal]
            split = self._first_at_least(
                self.keys[last] & ~(open_bits[is_internal] >> 1), first, last
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.last, self.open_bits = map(np.concatenate, zip(*levels))
        self.zero_child = len(self.roots) + 2 * (np.cumsum(self.open_bits > 0) - 1)

    def spanning_links(self, budget: int) -> pa.RecordBatch:
        """Link each key to the smallest key of its connected component within its trie."""
        labels = self._components(budget)
        keys = self.keys.view(np.int64)
        linked = keys != keys[labels]
        return pa.record_batch(
            {"fingerprint": keys[linked], "neighbour": keys[labels[linked]]}
        )

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while (low < high).any():
            mid = (low + high) // 2
            search_left = self.keys[mid] >= targets
            low = np.where(search_left, low, mid + 1)
            high = np.where(search_left, mid, high)
        return low

    def _components(self, budget: int) -> np.ndarray:
        """Label connected components by depth-first traversal of node pairs in bounded batches."""
        labels = run_ids = np.arange(len(self.keys))
        paths = self.keys[self.first]
        stack = [np.stack([self.roots, self.roots])]
        while stack:
            node, other = pairs = stack.pop()
            prefix_mask = _ALL_BITS ^ (self.open_bits[node] | self.open_bits[other])
            pairs = pairs[
                :,
                np.bitwise_count((paths[node] ^ paths[other]) & prefix_mask) <= budget,
            ]
            # Skip pairs whose keys are already all in the same component.
            first, last = self.first[pairs], self.last[pairs]
            is_connected = (run_ids[first] == run_ids[last]).all(0) & (
                labels[first[0]] == labels[first[1]]
            )
            pairs = pairs[:, ~is_connected]
            is_leaf_pair = (self.open_bits[pairs] == 0).all(0)
            if is_leaf_pair.any():
                labels = _union_components(labels, self.first[pairs[:, is_leaf_pair]])
                run_ids = np.cumsum(np.diff(labels, prepend=labels[0]) != 0)
            child_pairs = self._children(*pairs[:, ~is_leaf_pair])
            starts = range(0, child_pairs.shape[1], _PAIRS_PER_BATCH)
            stack += (
                child_pairs[:, start : start + _PAIRS_PER_BATCH] for start in starts
            )
        return labels

    def _children(self, node: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the child pairs obtained by expanding the node with the shorter prefix."""
        left = self.zero_child[node[node == other]]
        node, other = node[node != other], other[node != other]
        has_shorter_prefix = self.open_bits[node] >= self.open_bits[other]
        expanded = self.zero_child[np.where(has_shorter_prefix, node, other)]
        unexpanded = np.where(has_shorter_prefix, other, node)
        return np.stack(
            [
                np.concatenate([expanded, expanded + 1, left, left, left + 1]),
                np.concatenate([unexpanded, unexpanded, left + 1, left, left + 1]),
            ]
        )


def _smear_bits(values: np.ndarray) -> np.ndarray:
    """Set all bits below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return values


def _union_components(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components of each pair, labelling each component with its smallest index."""
    labels = labels.copy()
    while (is_unmerged := labels[pairs[0]] != labels[pairs[1]]).any():
        pairs = labels[pairs[:, is_unmerged]]
        np.minimum.at(labels, pairs.max(0), pairs.min(0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
