"""Build a deduplicated training sample of labelled texts.

Duplicates add no information. If counted separately, their ordinary words would appear predictive
of the label and outweigh the words that actually are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from appgauge.execution import broadcast_if_small, materialize
from appgauge.llm.rows import sample_by_hash
from appgauge.llm.words import ALPHANUMERIC, Words, to_list_array, mix64
from appgauge.llm.workers import make_text_udf

_SHINGLE_WORDS = 3
_NUM_HASHES = 64
_MIN_SIMILARITY = 0.5


def sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` of ``(text_hash, text, label)``, given one label per ``doc_id``.

    Exact duplicates are merged before sampling, and conflicting labels resolve to 1. Sampled near
    duplicates with the same label (shingle Jaccard similarity of about 0.5 or more) are reduced to
    one representative.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    labelled = materialize(
        labels.join(texts.drop("text"), "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sampled_labels = broadcast_if_small(sample_by_hash(labelled, max_rows, "text_hash"))
    sample = materialize(
        texts.join(sampled_labels, ["doc_id", "text_hash"]).drop("doc_id").distinct()
    )
    return sample.join(
        broadcast_if_small(_find_near_duplicates(sample)), "text_hash", "left_anti"
    )


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the ``text_hash`` of each near duplicate of an earlier text with the same label."""
    spark = sample.sparkSession
    signature_col = make_text_udf(spark, _compute_minhash_signatures, "array<long>")(
        "text"
    ).alias("signature")
    table = (
        sample.select("text_hash", "label", signature_col)
        .toArrow()
        .sort_by("text_hash")
    )
    signature_array = table["signature"].combine_chunks()
    table = table.filter(signature_array.value_lengths().to_numpy() > 0)
    hashes = signature_array.flatten().to_numpy().reshape(-1, _NUM_HASHES)
    signatures = 2 * hashes + table["label"].to_numpy()[:, None]
    is_duplicate = np.zeros(len(table), bool)
    for column in signatures.T:
        _, first_idx, inverse = np.unique(
            column, return_index=True, return_inverse=True
        )
        candidates = np.flatnonzero(first_idx[inverse] < np.arange(len(table)))
        similarity = (
            signatures[candidates] == signatures[first_idx[inverse[candidates]]]
        ).mean(axis=1)
        is_duplicate[candidates] |= similarity >= _MIN_SIMILARITY
    return spark.createDataFrame(
        pa.table({"text_hash": table["text_hash"].to_numpy()[is_duplicate]})
    )


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash signature, or an empty list if it is shorter than a shingle."""
    words = Words(texts, ALPHANUMERIC)
    word_idx, shingles = words.shingles(_SHINGLE_WORDS)
    starts = np.flatnonzero(np.diff(words.owners[word_idx], prepend=-1))
    multipliers = mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    lengths = _NUM_HASHES * (words.counts >= _SHINGLE_WORDS)
    return to_list_array((min_hashes.ravel() >> 2).view(np.int64), lengths)
