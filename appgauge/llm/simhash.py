"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

Finding the groups reads the texts once and never shuffles them. Fingerprints are deduplicated
before the join, so any number of exact duplicates costs the same as a single document.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from appgauge.execution import broadcast_if_small, materialize
from appgauge.llm.components import connected_components
from appgauge.llm.hamming_trie import link_similar_fingerprints
from appgauge.llm.rows import document_key, unique_column_name
from appgauge.llm.words import NON_SPACE, Words, lengths_to_offsets, concat_ranges
from appgauge.llm.workers import make_text_udf
from appgauge.operators.skew import join_group_aggregates

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_TRIE_SIZE = 200_000

_HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in over half of the XXH64 shingle hashes. A text with fewer than ``shingle_words`` words forms
    one shingle. Null or blank text has fingerprint zero, which is linked like any other.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Duplicate rows each count toward ``component_size``.

    Args:
        max_trie_size: Approximate limit on fingerprints per task. Does not affect the result.
    """
    groups = _group_by_fingerprint(docs, shingle_words, max_distance, max_trie_size)
    return groups.select("key.doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_trie_size: int = MAX_TRIE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all its columns.

    Keeps the row with the smallest id, with nulls last. Ties between rows with the same id and
    text are broken arbitrarily. The texts are shuffled once, and only if such duplicates exist
    or there are too many dropped keys to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    key_counts = materialize(
        _group_by_fingerprint(docs, shingle_words, max_distance, max_trie_size)
        .filter(col("component_size") > 1)
        .groupBy(
            col("key").alias(key_col), (col("key") != col("keeper.key")).alias("goes")
        )
        .count()
    )
    keyed = docs.withColumn(key_col, document_key())
    if not key_counts.filter(col("count") > 1).isEmpty():
        keyed = keyed.dropDuplicates([key_col])
    keys_to_drop = broadcast_if_small(key_counts.filter("goes").select(key_col))
    return keyed.join(keys_to_drop, key_col, "left_anti").drop(key_col)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_trie_size: int
) -> DataFrame:
    fingerprint_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("key"), fingerprint_udf("text").alias("fingerprint")
        )
    )
    distinct = materialize(doc_fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        link_similar_fingerprints(distinct, max_distance, max_trie_size)
    )

    def aggregate_by_component(groups: DataFrame) -> DataFrame:
        joined = groups.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return join_group_aggregates(
            joined.withColumn("root", coalesce("root", "fingerprint")),
            ["root"],
            "fingerprint",
            F.min("earliest").alias("keeper"),
            F.sum("copies").alias("component_size"),
        )

    nulls_last_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    return join_group_aggregates(
        doc_fingerprints,
        ["fingerprint"],
        "key",
        F.min(nulls_last_key).alias("earliest"),
        count("*").alias("copies"),
        then=aggregate_by_component,
    ).withColumn("component_id", col("keeper.key.doc_id"))


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute the SimHash of each text in a block as a signed 64-bit integer."""
    words = Words(texts, NON_SPACE)
    # Normalize whitespace to single spaces so that every shingle is a contiguous slice.
    normalized = b" ".join(words.data.split())
    word_starts = lengths_to_offsets(words.lengths + 1)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    first = concat_ranges(words.first[:-1], shingle_counts)
    stop = first + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    bounds = zip(word_starts[first].tolist(), (word_starts[stop] - 1).tolist())
    shingles = (normalized[start:end] for start, end in bounds)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, len(first)
    )

    non_empty = np.flatnonzero(shingle_counts)
    starts = lengths_to_offsets(shingle_counts)[non_empty]
    totals = shingle_counts[non_empty]
    simhashes = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        simhashes[non_empty] |= (2 * bit_counts > totals).astype(np.uint64) << bit
    return pa.array(simhashes.view(np.int64))
