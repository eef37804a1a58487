"""Text statistics used by the quality rules, computed over full texts in a single scan."""

from __future__ import annotations

from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.llm.rows import unique_column_name
from appgauge.llm.words import (
    NON_SPACE,
    Words,
    byte_class,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
)
from appgauge.llm.workers import make_text_udf

REPEAT_WINDOW = 8

# Byte lookup table for each character count. UTF-8 continuation bytes (0x80-0xBF) are excluded.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        NON_SPACE[byte] and not 0x80 <= byte < 0xC0 for byte in range(256)
    ),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(ascii_uppercase.encode()),
    "n_stops": byte_class(b".!?"),
}
STATISTIC_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_short_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts below. Words are split on ASCII whitespace; null text yields all zeros.

    - ``n_words``; ``word_chars``: code points in words; ``n_short_words``: words of up to 3 bytes.
    - ``n_symbols``, ``n_capitals``, ``n_stops``: occurrences of ``#*$%&|<>``, A-Z and ``.!?``.
    - ``n_stutters``: words equal to the previous word.
    - ``n_repeat_words``: words inside any 8-word window that occurs more than once in the text.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    """
    schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    stats_col = unique_column_name(docs, "counted")
    return (
        docs.withColumn(
            stats_col, make_text_udf(docs.sparkSession, count_block, schema)("text")
        )
        .withColumns({name: col(stats_col)[name] for name in STATISTIC_COLUMNS})
        .drop(stats_col)
    )


def count_block(texts: pa.Array) -> pa.Array:
    """Compute the `STATISTIC_COLUMNS` for each text in a block."""
    words = Words(texts, NON_SPACE, lower=False)
    data, offsets = get_bytes_and_offsets(texts)
    counts = {"n_words": words.counts}
    for name, table in _CHARACTER_CLASSES.items():
        counts[name] = _count_per_segment(
            np.frombuffer(bytes(data).translate(table), bool), offsets
        )

    # Salt each word hash with its text's index so that words only match within the same text.
    salted_hashes = words.hashes + mix64(words.owners.view(np.uint64))
    equals_previous = np.concatenate([[False], salted_hashes[1:] == salted_hashes[:-1]])
    counts["n_short_words"] = _count_per_segment(words.lengths <= 3, words.first)
    counts["n_stutters"] = _count_per_segment(equals_previous, words.first)
    counts["n_repeat_words"] = _count_per_segment(
        _in_repeated_window(words), words.first
    )

    lines_per_text = (
        text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
    )
    non_blank_lines = [
        [line for line in lines if line.strip()] for lines in lines_per_text
    ]
    counts["n_lines"] = [len(lines) for lines in non_blank_lines]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in non_blank_lines]
    columns = [pa.array(counts[name], pa.int64()) for name in STATISTIC_COLUMNS]
    return pa.StructArray.from_arrays(columns, STATISTIC_COLUMNS)


def _count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> list[int]:
    bounds = offsets.tolist()
    return [
        np.count_nonzero(flags[start:end]) for start, end in zip(bounds, bounds[1:])
    ]


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts, hashes = words.shingles(REPEAT_WINDOW)
    salted_hashes = hashes + mix64(words.owners[window_starts].view(np.uint64))
    _, window_ids, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    is_repeat_start = np.zeros(len(words.starts), bool)
    is_repeat_start[window_starts[counts[window_ids] > 1]] = True
    prefix_sums = lengths_to_offsets(is_repeat_start)
    ends = np.arange(1, len(is_repeat_start) + 1)
    return prefix_sums[ends] > prefix_sums[np.maximum(ends - REPEAT_WINDOW, 0)]
