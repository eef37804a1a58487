"""Index of quantized vectors that bounds inner products using angles to reference directions.

If two vectors are at angles ``a`` and ``b`` to a direction, the angle between them ranges from
``|a - b|`` to ``a + b``, so their cosine similarity is within ``cos a cos b +/- sin a sin b``. The
same triangle inequality applies to their residuals orthogonal to that direction. With several
orthogonal directions, the cosine products therefore add up and the radius shrinks to the product of
the sines to the spanned subspace. Multiplying by both norms gives bounds on the inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    greatest,
    lit,
    struct,
)

from appgauge.execution import materialize, ship_package
from appgauge.llm.rows import sample_by_hash
from appgauge.llm.words import get_bytes_and_offsets, lengths_to_offsets

# ``width`` is the number of bytes per vector component, using the smallest integer type that fits.
_INDEX_SCHEMA = "norm double, angles binary, width byte, vector binary"
_ANGLE_DTYPE = np.dtype("<u2")
_ANGLE_STEP = np.pi / np.iinfo(_ANGLE_DTYPE).max
_BYTE_WIDTHS = (1, 2, 4, 8)
_INT64_INFO = np.iinfo(np.int64)
# The largest double below 2^63.
_MAX_COMPONENT = float(2**63 - 1024)
_MAX_SAFE_SCORE = 2.0**62
_CELLS_PER_BATCH = 1 << 21


def build_index(
    vectors: DataFrame,
    scale: int = 256,
    directions: int = 48,
    max_fit_rows: int = 4_000,
) -> DataFrame:
    """Index ``vec_id``, ``label`` and ``embedding`` rows and materialize them in the shared folder.

    Each component ``x`` is quantized to ``floor(scale * x)`` and clipped to the int64 range. Rows
    with a null id, label or embedding, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest by label and embedding. Shorter embeddings,
    including empty ones, are zero-padded.

    Args:
        directions: Number of reference directions. More directions give tighter bounds.
        max_fit_rows: Maximum sample size for fitting the principal axes used as directions. The
            directions only affect how much is pruned, never the results.
    """
    ship_package(vectors.sparkSession)
    non_null_df = vectors.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).dropna()
    max_abs = greatest(-array_min("embedding"), array_max("embedding"), lit(0))
    # With no match, array_contains returns null if any element is null, so those rows are dropped.
    valid_df = non_null_df.filter(
        (max_abs < np.inf) & ~array_contains("embedding", np.inf)
    )
    sample = (
        sample_by_hash(valid_df, max_fit_rows, "vec_id").select("embedding").toArrow()
    )
    axes = _principal_axes(
        _quantize(sample["embedding"].combine_chunks(), scale), directions
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("row")
    )
    label_type = valid_df.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label_type}, {_INDEX_SCHEMA}"
    return materialize(
        deduplicated_df.select("vec_id", "row.*").mapInArrow(
            partial(_index_batches, scale, axes), schema
        )
    )


@dataclass(frozen=True)
class IndexBlock:
    """A block of index rows stored as NumPy arrays.

    Attributes:
        terms: Each row's cosines, sine to the reference subspace and error margin, all scaled by
            its norm. The inner product of two rows' terms is an upper bound on their score.
    """

    vectors: np.ndarray
    norms: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> IndexBlock:
        angle_bytes, _ = get_bytes_and_offsets(
            rows["angles"].cast(pa.large_binary()).combine_chunks()
        )
        cosines = np.cos(
            np.frombuffer(angle_bytes, _ANGLE_DTYPE).reshape(len(rows), -1)
            * _ANGLE_STEP
        )
        # Rounding shifts the cosine vector by at most half this margin, and a dot product of two
        # such vectors by less than the margin. It also far exceeds any floating-point error.
        margin = 1.5 * _ANGLE_STEP * np.sqrt(cosines.shape[1])
        sines = np.sqrt(np.maximum(1 + margin - (cosines**2).sum(axis=1), 0))
        terms = np.column_stack([cosines, sines, np.full(len(rows), np.sqrt(margin))])
        norms = rows["norm"].to_numpy()
        return cls(_unpack_vectors(rows), norms, terms * norms[:, None])

    def __getitem__(self, rows: slice) -> IndexBlock:
        return IndexBlock(self.vectors[rows], self.norms[rows], self.terms[rows])

    def score_bounds(self, other: IndexBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for every pair of rows."""
        lower_terms = self.terms.copy()
        lower_terms[:, -2:] *= -1
        lower = lower_terms @ other.terms.T
        upper = self.terms @ other.terms.T
        if self.norms.max() * other.norms.max() >= _MAX_SAFE_SCORE:
            return lower.clip(_INT64_INFO.min, _INT64_INFO.max), upper.clip(
                _INT64_INFO.min, _INT64_INFO.max
            )
        return lower, upper

    def scores(
        self, rows: np.ndarray, other: IndexBlock, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for the given row pairs, clipped to the int64 range."""
        dim = min(self.vectors.shape[1], other.vectors.shape[1])
        left = self.vectors[:, :dim]
        right = other.vectors[:, :dim]
        scores = np.empty(len(rows), np.int64)
        batch_size = _CELLS_PER_BATCH // dim + 1
        for start in range(0, len(rows), batch_size):
            pairs = slice(start, start + batch_size)
            operands = left.take(rows[pairs], axis=0), right.take(
                other_rows[pairs], axis=0
            )
            scores[pairs] = np.einsum("ij,ij->i", *operands, dtype=np.int64)
        for pair in np.flatnonzero(
            self.norms[rows] * other.norms[other_rows] >= _MAX_SAFE_SCORE
        ):
            exact_score = left[rows[pair]].astype(object) @ right[
                other_rows[pair]
            ].astype(object)
            scores[pair] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
        return scores


def _pad_to_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Split flat values by ``lengths`` into a zero-padded matrix with at least one column."""
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Quantize embeddings to integer values, returned as a float64 matrix."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    clipped = values.clip(-_MAX_COMPONENT / scale, _MAX_COMPONENT / scale)
    quantized = np.floor(clipped * scale).clip(-_MAX_COMPONENT, _MAX_COMPONENT)
    return _pad_to_matrix(quantized, embeddings.value_lengths().to_numpy())


def _normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1)[:, None], norms


def _principal_axes(sample: np.ndarray, num_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized sample as orthonormal columns."""
    unit_vectors, _ = _normalize(sample)
    return (
        np.linalg.svd(unit_vectors, full_matrices=False).Vh[:num_axes].T
        if len(sample)
        else np.eye(1)
    )


def _index_batches(
    scale: int, axes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _quantize(batch["embedding"], scale)
        (unit_vectors, norms), dim = _normalize(vectors), min(
            len(axes), vectors.shape[1]
        )
        angles = np.arccos((unit_vectors[:, :dim] @ axes[:dim]).clip(-1, 1))
        width = next(
            width
            for width in _BYTE_WIDTHS
            if np.abs(vectors).max() < 2.0 ** (8 * width - 1)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "label": batch["label"],
                "norm": norms,
                "angles": _pack_matrix(
                    np.rint(angles / _ANGLE_STEP).astype(_ANGLE_DTYPE)
                ),
                "width": np.full(len(batch), width, np.int8),
                "vector": _pack_matrix(vectors.astype(f"<i{width}")),
            }
        )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(np.full(len(matrix), matrix[0].nbytes)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _unpack_vectors(rows: pa.Table) -> np.ndarray:
    widths = rows["width"].to_numpy()
    packed = rows["vector"].cast(pa.large_binary()).combine_chunks()
    lengths = np.diff(get_bytes_and_offsets(packed)[1]) // widths
    vectors = np.zeros((len(rows), lengths.max()), f"<i{widths.max()}")
    for width in np.unique(widths):
        mask = widths == width
        components, _ = get_bytes_and_offsets(packed.filter(mask))
        unpacked = _pad_to_matrix(
            np.frombuffer(components, f"<i{width}"), lengths[mask]
        )
        vectors[mask, : unpacked.shape[1]] = unpacked
    return vectors
