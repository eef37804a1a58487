"""Exact hard negative mining for contrastive training, using the angular triangle inequality.

A hard negative scores nearly as high against an anchor as a positive does; one that scores higher
is more likely mislabelled. Positives and negatives are therefore both the top-k rows within a score
range (a *window*), and the same search finds both.

Anchors and rows are hash-partitioned into blocks of bounded size and processed in tiles of one
block from each side. The stored angles bound each pair's score, and only pairs whose bounds overlap
a window are scored. Once a window is full, its lower bound rises to its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from appgauge.execution import materialize
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import truncating_divide
from appgauge.llm.angle_index import IndexBlock
from appgauge.llm.words import concat_ranges
from appgauge.operators.shaping import top_k

_INT64_INFO = np.iinfo(np.int64)
_MATCH_SCHEMA = (
    "anchor_id long, window_id long, window_score long, vec_id long, score long"
)
_ANCHORS_PER_BATCH = 128
# Scan rows in growing batches so that the windows narrow before most rows are tested.
_FIRST_RUN, _LONGEST_RUN = 64, 2048


def mine_hard_negatives(
    index: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    block_bytes: int = 16 << 20,
    scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top negatives within the score band for each anchor and each of its top positives.

    A positive is another row with the anchor's label; a negative has a different label. Rows are
    ranked by descending score, with ties broken by ascending id. If fewer rows qualify than
    requested, all are used. A positive scoring below 0 has an empty band, and an empty index
    returns no rows.

    Args:
        index: Output of `build_index`, which documents how invalid rows are handled.
        is_anchor: Predicate on ``vec_id`` and ``label`` that selects the anchors.
        band: Minimum and maximum score of a negative, as a percentage of its positive's score.
        block_bytes: Approximate size of the index block that a task holds for each side.
        scored: Accumulator for the number of pairs that pass the filter, for tuning the index.

    Returns:
        A DataFrame with ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    if not (num_positives > 0 and num_negatives > 0 and 0 <= band[0] < band[1] <= 100):
        raise ValueError(
            "Both counts must be positive, and the band must rise within 0 to 100"
        )
    row_bytes = length("vector") + 4 * length("angles")
    total_bytes = index.agg(F.sum(when(is_anchor, row_bytes)), F.sum(row_bytes)).first()
    anchor_blocks, row_blocks = (
        max(ceil((total or 0) / block_bytes), 1) for total in total_bytes
    )
    cores = index.sparkSession.sparkContext.defaultParallelism
    grid = anchor_blocks, max(row_blocks, ceil(cores / anchor_blocks))
    search = partial(_top_k_per_window, index, grid, scored)
    anchors = index.filter(is_anchor)

    unbounded = _score_window(
        lit(0), lit(0), lit(_INT64_INFO.min), lit(_INT64_INFO.max)
    )
    top_positives = search(
        anchors.withColumn("windows", array(unbounded)), num_positives, same_label=True
    )
    score = col("score").cast("decimal(19,0)")
    bounds = truncating_divide(score * band[0] + 99, 100), truncating_divide(
        score * band[1], 100
    )
    window = _score_window(col("vec_id"), col("score"), *bounds)
    bands = top_positives.filter("score >= 0").groupBy(col("anchor_id").alias("vec_id"))
    probes = anchors.join(
        materialize(bands.agg(collect_list(window).alias("windows"))), "vec_id"
    )
    return search(probes, num_negatives, same_label=False).select(
        "anchor_id",
        *alias_columns(positive_id="window_id", rank="place", negative_id="vec_id"),
        *alias_columns(positive_score="window_score", negative_score="score"),
    )


def _score_window(*fields: Column) -> Column:
    """Build a window struct from the source id and score and the ``low`` and ``high`` bounds."""
    return struct(*fields).cast("struct<id: long, score: long, low: long, high: long>")


def _top_k_per_window(
    index: DataFrame,
    grid: tuple[int, int],
    scored: Accumulator | None,
    probes: DataFrame,
    keep: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``keep`` rows in each of the anchors' ``windows``, with rank in ``place``."""
    anchor_blocks, row_blocks = grid
    shuffle_partitions = int(
        index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(anchor_blocks * row_blocks, shuffle_partitions)

    def replicate_to_tiles(
        df: DataFrame, num_blocks: int, stride: int, offsets: Column
    ) -> DataFrame:
        first_tile = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int") * stride
        replicas = df.withColumn("tile", explode(offsets))
        return replicas.withColumn("tile", first_tile + col("tile")).repartitionById(
            num_tasks, "tile"
        )

    def tile_offsets(count: int, step: int) -> Column:
        return sequence(lit(0), lit((count - 1) * step), lit(step))

    def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_tile(anchors, rows, keep, same_label, scored)

    left = replicate_to_tiles(
        probes, anchor_blocks, row_blocks, tile_offsets(row_blocks, 1)
    ).groupBy("tile")
    right = replicate_to_tiles(
        index.toDF(*index.columns),
        row_blocks,
        1,
        tile_offsets(anchor_blocks, row_blocks),
    )
    matches = left.cogroup(right.groupBy("tile")).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )
    return top_k(matches, ["anchor_id", "window_id"], [desc("score"), "vec_id"], keep)


def _search_tile(
    anchors: pa.Table,
    rows: pa.Table,
    keep: int,
    same_label: bool,
    scored: Accumulator | None,
) -> pa.Table:
    matches = [np.empty((5, 0), np.int64)]
    if len(anchors) and len(rows):
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        anchor_ids = anchors["vec_id"].to_numpy()
        raw_labels = pa.chunked_array(anchors["label"].chunks + rows["label"].chunks)
        label_codes = raw_labels.combine_chunks().dictionary_encode().indices.to_numpy()
        anchor_labels, labels = np.split(label_codes, [len(anchors)])
        row_block = IndexBlock.of(rows)
        anchor_block = IndexBlock.of(anchors)
        for start in range(0, len(anchors), _ANCHORS_PER_BATCH):
            anchor_slice = slice(start, start + _ANCHORS_PER_BATCH)
            windows = _WindowTopK(
                anchors["windows"][anchor_slice].combine_chunks(), keep
            )
            for row_slice in _runs(len(rows)):
                is_eligible = (
                    anchor_labels[anchor_slice, None] == labels[row_slice]
                ) == same_label
                is_eligible &= anchor_ids[anchor_slice, None] != ids[row_slice]
                bounds = anchor_block[anchor_slice].score_bounds(row_block[row_slice])
                anchor, row = windows.overlapping(*bounds, is_eligible)
                scores = anchor_block[anchor_slice].scores(
                    anchor, row_block[row_slice], row
                )
                windows.offer(anchor, ids[row_slice][row], scores)
                if scored is not None:
                    scored.add(len(anchor))
            matches.append(windows.best(anchor_ids[anchor_slice]))
    return pa.table(
        list(np.hstack(matches)), _MATCH_SCHEMA.replace(" long", "").split(", ")
    )


def _runs(num_rows: int) -> Iterator[slice]:
    start = 0
    while start < num_rows:
        end = start + min(max(start, _FIRST_RUN), _LONGEST_RUN)
        yield slice(start, end)
        start = end


class _WindowTopK:
    """Track the top-k rows per score window for a batch of anchors, with one array row per anchor.

    Rows must be offered in ascending id order. Ties go to the smaller id, so a later row must
    strictly exceed a full window's lowest score.
    """

    def __init__(self, windows: pa.Array, keep: int):
        counts = windows.value_lengths().to_numpy()
        self._keep = keep
        anchor = np.repeat(np.arange(len(counts)), counts)
        slot = concat_ranges(0 * counts, counts)
        fields = np.zeros((4, len(counts), counts.max()), np.int64)
        fields[:, anchor, slot] = [
            field.to_numpy() for field in windows.flatten().flatten()
        ]
        self._names, (self._low, self._high) = fields[:2], fields[2:]
        self._is_open = np.arange(counts.max()) < counts[:, None]
        # Anchor index, window slot, id and score of each current top-k row.
        self._kept = np.empty((4, 0), np.int64)

    def overlapping(
        self, lower: np.ndarray, upper: np.ndarray, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible (anchor, row) pairs whose bounds overlap one of the anchor's windows."""
        overlaps = np.zeros_like(is_eligible)
        for low, high in zip(
            np.where(self._is_open, self._low, np.inf).T, self._high.T * 1.0
        ):
            overlaps |= (upper >= low[:, None]) & (lower <= high[:, None])
        return np.divmod(np.flatnonzero(overlaps & is_eligible), is_eligible.shape[1])

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        min_scores = np.where(self._is_open, self._low, _INT64_INFO.max).min(axis=1)
        selected = np.flatnonzero(scores >= min_scores[anchors])
        anchors = anchors[selected]
        ids = ids[selected]
        scores = scores[selected]
        in_window = (self._low[anchors] <= scores[:, None]) & (
            scores[:, None] <= self._high[anchors]
        )
        pair, slot = np.nonzero(in_window & self._is_open[anchors])
        candidates = np.hstack(
            [self._kept, [anchors[pair], slot, ids[pair], scores[pair]]]
        )
        candidates = candidates[
            :, np.lexsort((candidates[2], ~candidates[3], candidates[1], candidates[0]))
        ]
        window_keys = candidates[0] * self._low.shape[1] + candidates[1]
        rank = np.arange(len(window_keys)) - np.searchsorted(window_keys, window_keys)
        self._kept = candidates[:, rank < self._keep]
        anchor, slot, _, kth_score = candidates[:, rank == self._keep - 1]
        self._is_open[anchor, slot] = kth_score < self._high[anchor, slot]
        self._low[anchor, slot] = kth_score + self._is_open[anchor, slot]

    def best(self, anchor_ids: np.ndarray) -> np.ndarray:
        """Return the top-k matches as one array row per `_MATCH_SCHEMA` column."""
        anchor, slot, ids, scores = self._kept
        return np.vstack(
            [anchor_ids[anchor], self._names[:, anchor, slot], ids, scores]
        )
