"""Detect terms with interaction effects without enumerating term pairs.

Each term has a latent factor vector, as in a factorization machine. For small factors the loss
gradient is linear in them, so applying it repeatedly is a power iteration that converges toward the
interactions that best explain the model's residuals. Each pass costs one scan of the texts' terms,
with the sparse gradients summed per task.

Factors for this many terms would also fit noise. They are therefore fitted on half of the texts,
and a term is selected only if its gradient is still highly significant on the held-out half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_RANK, _PASSES = 3, 5
# Z-score threshold, giving about one false positive per two million tests.
MIN_EVIDENCE = 5.0
# Limits the task count so that the partial sums collected on the driver total about this size.
_MAX_RESULT_BYTES = 64 << 20
_ROWS_PER_BATCH = 256


def find_interacting_terms(
    texts: DataFrame, is_feature: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a boolean mask of the terms whose interactions explain residuals on held-out texts.

    Args:
        texts: Materialized DataFrame with each text's ``text_hash``, distinct term ids (``terms``),
            ``label`` and current ``score``.
        is_feature: Boolean mask of the terms that are already features. Terms that interact with
            these are detected even if they are too rare to be significant among all interactions.
    """
    factors = np.random.default_rng(seed).normal(size=(len(is_feature), _RANK))
    for _ in range(_PASSES):
        gradients, _ = _gradients(texts.filter("text_hash % 2 = 0"), factors)
        factors = np.linalg.qr(gradients).Q
    probes = np.column_stack([factors, is_feature])
    gradients, variances = _gradients(texts.filter("text_hash % 2 != 0"), probes)
    return (gradients**2 > MIN_EVIDENCE**2 * variances + 1e-12).any(axis=1)


def _gradients(texts: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute the gradient for each ``factors`` entry and its variance under the null hypothesis.

    The hash space bounds the number of terms, and therefore the broadcast and result sizes.
    """
    sc = texts.sparkSession.sparkContext
    shape = (2, *factors.shape)
    factors_bc = sc.broadcast(factors.T.astype(np.float32, order="C"))

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                add_gradients(
                    sums, batch[start : start + _ROWS_PER_BATCH], factors_bc.value
                )
        yield pa.record_batch({"sums": [sums.astype(np.float32).tobytes()]})

    num_tasks = min(sc.defaultParallelism, _MAX_RESULT_BYTES // factors.nbytes + 1)
    partial_sums = (
        texts.coalesce(num_tasks).mapInArrow(sum_gradients, "sums binary").collect()
    )
    factors_bc.destroy()
    arrays = (
        np.frombuffer(sums, np.float32).reshape(shape) for (sums,) in partial_sums
    )
    return sum(arrays, np.zeros(shape))


def add_gradients(sums: np.ndarray, texts: pa.RecordBatch, factors: np.ndarray) -> None:
    """Accumulate a batch's gradients and variances into ``sums`` in place.

    A term's partial derivative within a text is the sum of the other terms' factors.
    """
    counts = texts["terms"].value_lengths().to_numpy()
    term_ids = texts["terms"].flatten().to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), counts)
    scores = texts["score"].to_numpy()
    residuals = texts["label"].to_numpy() - scores
    scale = 1 / np.maximum(counts, 1)
    scaled_residuals = (residuals * scale)[row_ids]
    variances = (np.maximum(residuals**2, scores * (1 - scores)) * scale**2)[row_ids]
    for column, factor in enumerate(factors):
        term_factors = factor[term_ids]
        derivatives = (
            np.bincount(row_ids, term_factors, len(texts))[row_ids] - term_factors
        )
        np.add.at(sums[0, :, column], term_ids, scaled_residuals * derivatives)
        np.add.at(sums[1, :, column], term_ids, variances * derivatives**2)
