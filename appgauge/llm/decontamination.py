"""Find benchmark text in documents with a prefix-filtered set join (Chaudhuri et al., 2006).

Each window of a benchmark item is a set of shingles with offsets. A document span that contains
``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them:

1. Count the benchmark shingles across the corpus and keep the ``n - needed + 1`` rarest in each
   window as its *prefix*. For exact containment, the prefix is a single shingle.
2. Join the document shingles to the prefixes.
3. Drop candidates where the document is shorter than the window, or where the shingle's position
   puts the window out of bounds.
4. Verify the remaining candidates word by word over a span of the window's length.

Texts are scanned twice and never shuffled; each candidate carries only a few context words. The
benchmark stays distributed. Only a bounded-size Bloom filter is broadcast, to prefilter the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from appgauge.execution import broadcast_if_small, materialize
from appgauge.llm.hash_filter import BloomFilter
from appgauge.llm.rows import KEY_TYPE, document_key, unique_column_name
from appgauge.llm.words import ALPHANUMERIC, Words, to_list_array, concat_ranges
from appgauge.llm.workers import iter_text_blocks, iter_row_blocks, make_text_udf
from appgauge.operators.skew import salted_join

_PROBE_SCHEMA = f"""
    key {KEY_TYPE},
    n_words long,
    probes array<struct<shingle: long, position: long, context_start: long, context: array<string>>>
"""


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.

    Attributes:
        window_words: Sliding window size in words. A shorter item forms a single window, and an
            item without words has none.
        shingle_words: Shingle size in words. A shorter window forms a single shingle.
        containment: Minimum fraction of a window's shingles that a span must match at the same
            offsets. A value of 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Need 1 <= shingle_words <= window_words and 0 < containment <= 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the benchmark text in each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. Duplicate item ids are listed once. Items with
    a null id contribute to the spans but are not listed. Null or empty documents have no matches,
    and an empty benchmark matches nothing.

    Returns:
        ``doc_id``; ``n_words``; ``spans``, the merged ``(start, end)`` word ranges of all matched
        windows, zero-based and end-exclusive; ``n_hit``, the number of words in those spans; and
        the sorted ``item_ids``.
    """
    word_counts, matches, windows = _find_matches(docs, benchmark, matching)
    matched_items = (
        salted_join(
            matches.select("key", "words").distinct(), windows, ["words"], "key"
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return word_counts.join(
        _merge_spans(matches).join(matched_items, "key"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches, _ = _find_matches(docs, benchmark, matching)
    join_key = unique_column_name(docs, "key")
    contaminated_keys = broadcast_if_small(
        matches.select(col("key").alias(join_key)).distinct()
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated_keys, join_key, "left_anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``n_words``, the window matches, and the window-to-item mapping."""
    spark = docs.sparkSession
    windows = materialize(_build_benchmark_windows(benchmark, matching))
    sizes = [size for (size,) in windows.select("shingle_words").distinct().collect()]
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .select(
            "words", "shingle_words", posexplode("shingles").alias("offset", "shingle")
        )
    )
    benchmark_filter = spark.sparkContext.broadcast(
        BloomFilter.of(window_shingles, "shingle")
    )
    frequencies = (
        docs.select("text")
        .mapInArrow(
            partial(_count_shingles, benchmark_filter, sizes), "shingle long, seen long"
        )
        .groupBy("shingle")
        .agg(F.sum("seen").alias("frequency"))
    )
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, frequencies, matching.containment)
    )

    prefix_filter = spark.sparkContext.broadcast(BloomFilter.of(prefixes, "shingle"))
    keyed_df = docs.select(document_key(), "text").toDF("key", "text")
    probed_df = materialize(
        keyed_df.mapInArrow(
            partial(_probe_batches, prefix_filter, sizes, matching), _PROBE_SCHEMA
        )
    )
    probes = probed_df.select("key", "n_words", inline("probes"))
    matches = materialize(
        _verify_candidates(salted_join(probes, prefixes, ["shingle"], "key"))
    )
    return (
        probed_df.select("key", "n_words"),
        matches,
        windows.select("words", "item_id").distinct(),
    )


def _build_benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per item and window, with its ``words`` and hashed ``shingles``."""
    shingle_udf = make_text_udf(
        benchmark.sparkSession,
        partial(_shingle_items, matching.shingle_words),
        "words array<string>, shingles array<long>",
    )
    items = benchmark.select("item_id", shingle_udf("text").alias("item")).select(
        "item_id", "item.*"
    )
    window_size = matching.window_words
    window_starts = sequence(
        lit(1), greatest(F.size("words") - window_size + 1, lit(1))
    )
    return items.withColumn(
        "first", explode(when(F.size("words") > 0, window_starts))
    ).select(
        "item_id",
        least(F.size("words"), lit(matching.shingle_words)).alias("shingle_words"),
        F.slice("words", col("first"), window_size).alias("words"),
        F.slice(
            "shingles", col("first"), window_size - matching.shingle_words + 1
        ).alias("shingles"),
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that every match contains at least one."""
    num_shingles = F.size("words") - col("shingle_words") + 1
    min_overlap = ceil(num_shingles * lit(containment).cast("decimal(10, 9)"))
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumns({"needed": min_overlap, "rank": row_number().over(rarest_first)})
        .filter(
            (col("rank") <= num_shingles - col("needed") + 1)
            & col("frequency").isNotNull()
        )
        .select("shingle", "offset", "words", "shingle_words", "needed")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return distinct ``(key, start, words)`` for candidates meeting the containment threshold."""
    window_size = F.size("words")
    shingle_size = col("shingle_words")
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= window_size
    is_in_bounds = start.between(0, col("n_words") - window_size)
    span_words = F.slice(
        "context", (start - col("context_start") + 1).cast("int"), window_size
    )
    matched_positions = F.filter(
        sequence(lit(1), window_size - shingle_size + 1),
        lambda pos: F.slice(span_words, pos, shingle_size)
        == F.slice("words", pos, shingle_size),
    )
    return (
        candidates.filter(
            when(
                is_long_enough & is_in_bounds,
                F.size(matched_positions) >= col("needed"),
            )
        )
        .select("key", start.alias("start"), "words")
        .distinct()
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` and compute ``n_hit`` per document."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("key", "start", (col("start") + F.size("words")).alias("end"))
        .withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )


def _shingle_items(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return each item's words and shingle hashes, in order."""
    words = Words(texts, ALPHANUMERIC)
    sizes = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - sizes + 1, 0)
    hash_by_start = np.zeros(len(words.starts), np.uint64)
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts, hashes = words.shingles(size)
        size_mask = sizes[words.owners[starts]] == size
        hash_by_start[starts[size_mask]] = hashes[size_mask]
    shingles = hash_by_start[concat_ranges(words.first[:-1], counts)].view(np.int64)
    word_strings = words.strings(np.arange(len(words.starts)))
    return pa.StructArray.from_arrays(
        [to_list_array(word_strings, words.counts), to_list_array(shingles, counts)],
        ["words", "shingles"],
    )


def _filter_shingles(words: Words, wanted: BloomFilter, sizes: list[int]) -> np.ndarray:
    """Return a 3-row array (start word, size, hash) of Bloom filter hits, sorted by position."""
    hits = [np.empty((3, 0), np.int64)]
    for size in sizes:
        starts, hashes = words.shingles(size)
        hit_idx = wanted.passing(hashes)
        hits.append(
            np.stack(
                [
                    starts[hit_idx],
                    np.full(len(hit_idx), size),
                    hashes[hit_idx].view(np.int64),
                ]
            )
        )
    shingles = np.concatenate(hits, axis=1)
    return shingles[:, np.argsort(shingles[0], kind="stable")]


def _count_shingles(
    wanted: Broadcast[BloomFilter], sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            _filter_shingles(Words(texts, ALPHANUMERIC), wanted.value, sizes)[2]
            for texts in iter_text_blocks(batch[0])
        ]
        shingles, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield pa.record_batch({"shingle": shingles, "seen": counts})


def _probe_batches(
    wanted: Broadcast[BloomFilter],
    sizes: list[int],
    matching: MatchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_blocks(batches, "text"):
        words = Words(texts, ALPHANUMERIC)
        probes = _attach_context(
            words, _filter_shingles(words, wanted.value, sizes), matching
        )
        yield pa.record_batch(
            {"key": rows["key"], "n_words": words.counts, "probes": probes}
        )


def _attach_context(
    words: Words, shingles: np.ndarray, matching: MatchConfig
) -> pa.Array:
    """Group ``shingles`` by text and attach the context words a matching window could cover."""
    starts, sizes, hashes = shingles
    text_idx = words.owners[starts]
    context_radius = np.where(
        sizes == matching.shingle_words, matching.window_words - sizes, 0
    )
    text_start = words.first[text_idx]
    context_start = np.maximum(starts - context_radius, text_start)
    lengths = (
        np.minimum(starts + sizes + context_radius, words.first[text_idx + 1])
        - context_start
    )
    context = to_list_array(
        words.strings(concat_ranges(context_start, lengths)), lengths
    )
    probes = pa.StructArray.from_arrays(
        [hashes, starts - text_start, context_start - text_start, context],
        ["shingle", "position", "context_start", "context"],
    )
    return to_list_array(probes, np.bincount(text_idx, minlength=len(words.counts)))
