"""Deduplicate passages using line-level content-defined chunking.

A rolling hash with a two-line window runs over the hashes of each text's non-blank lines, giving
one hash per pair of adjacent lines (the ``seams`` column). A chunk is a run of such line pairs and
starts wherever the rolling hash is a multiple of the mean chunk size. Boundaries depend only on
those two lines, so a passage is split the same way wherever it occurs. Chunks are counted by hash.

A duplicate passage rarely starts or ends on a chunk boundary. A refinement pass therefore also
counts the individual line pairs of non-duplicate chunks to find the passage's exact boundaries.

Counting shuffles only hashes. Text is shuffled only where a hash repeats, and duplicates are always
confirmed by exact comparison. Most documents without duplicates are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from appgauge.execution import materialize, ship_package
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.llm.hash_filter import with_may_match
from appgauge.llm.rows import document_key, unique_column_name
from appgauge.operators.shaping import union_all
from appgauge.operators.skew import join_group_aggregates

_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed": pa.list_(
            pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
        ),
    }
)


def remove_repeated_chunks(
    docs: DataFrame,
    mean_chunk_lines: int = 4,
    paragraph_words: int = 50,
    min_words: int = 0,
    refine: bool = True,
    report_as: str = "removed",
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by document id and line number.

    Duplicates within a document are also removed. Texts with nothing to remove, including null and
    empty ones, are returned unchanged; fully duplicated texts become empty. Rows with the same id
    and text are treated as one document, not as duplicates of each other.

    Args:
        mean_chunk_lines: Mean number of lines between rolling hash boundaries.
        paragraph_words: Minimum word count for a line to be treated as an unwrapped paragraph,
            which is also a chunk by itself. Shorter lines are only removed in multi-line chunks.
        min_words: Minimum combined word count for adjacent duplicate chunks to be removed. Set this
            when very short lines repeat by chance, as in dialogue or code.
        refine: Whether to also match passage boundaries and paragraphs, or only whole chunks.

    Returns:
        ``docs`` with deduplicated ``text`` and a ``report_as`` column of the removed
        ``(first_line, last_line)`` ranges, as inclusive 0-based line numbers in the original text.
    """
    ship_package(docs.sparkSession)
    chunks = materialize(
        _content_defined_chunks(docs, mean_chunk_lines, paragraph_words)
    )
    candidates = materialize(_find_duplicate_candidates(chunks, refine))
    key_hash = xxhash64("key").alias("hash")
    # Pack each row into one value so that both uses of `chunked` share one shuffle of the texts.
    packed = docs.select(document_key().alias("key"), array(struct("*")).alias("row"))
    flagged = with_may_match(
        packed.select("*", key_hash), candidates.select(key_hash), "hash"
    )
    chunked = flagged.where("may_match").join(candidates, "key", "left")
    row = element_at("row", 1)

    retained = _chunks_to_keep(
        chunked.select("key", "chunks", row.text.alias("text")), paragraph_words
    )
    duplicates = coalesce(array_except("chunks", "kept"), col("chunks"))
    result_col = unique_column_name(docs, "cut")
    result = alias_without_pushdown(
        **{result_col: _remove_duplicate_ranges(row.text, duplicates, min_words)}
    )
    cleaned = chunked.join(retained, "key", "left").select(row.alias("row"), result)
    return (
        union_all([cleaned, flagged.where("NOT may_match").select(row.alias("row"))])
        .select("row.*", result_col)
        .withColumn("text", coalesce(f"{result_col}.text", "text"))
        .withColumn(report_as, coalesce(f"{result_col}.removed", array()))
        .drop(result_col)
    )


def _line_range_struct(first: Column, last: Column, content_hash: Column) -> Column:
    return struct(*alias_columns(first_line=first, last_line=last, hash=content_hash))


def _content_defined_chunks(
    docs: DataFrame, mean_lines: int, paragraph_words: int
) -> DataFrame:
    """Return each chunk's ``key``, ``first_line``, ``last_line``, ``hash`` and ``parts``.

    ``parts`` holds the line ranges and hashes of the chunk's line pairs and candidate paragraphs.
    A single-line text forms one chunk.
    """
    line_metadata = transform(
        split("text", "\n"),
        lambda line, number: struct(
            *alias_columns(number=number, hash=xxhash64(line)),
            (btrim(line, lit(" \t\r")) == "").alias("blank"),
            (octet_length(line) >= 2 * paragraph_words - 1).alias("long"),
        ),
    )

    def build_line_pair(line: Column, next_line: Column) -> Column:
        # Cyclic polynomial hash (Buzhash): rotate left by one bit and XOR in the next line's hash.
        rotated = shiftleft(line.hash, 1).bitwiseOR(shiftrightunsigned(line.hash, 63))
        return _line_range_struct(
            line.number, next_line.number, rotated.bitwiseXOR(next_line.hash)
        )

    def build_paragraph(line: Column) -> Column:
        return _line_range_struct(line.number, line.number, when(line.long, line.hash))

    def mark_boundary(line_pair: Column, index: Column) -> Column:
        return when((index == 0) | (pmod(line_pair.hash, lit(mean_lines)) == 0), index)

    def build_chunk(start: Column, next_start: Column) -> Column:
        end = coalesce(next_start, size("lines") - 1)
        first, last = (get("lines", index).number for index in (start, end))
        paragraphs = transform(
            F.slice("lines", start + 1, end - start + 1), build_paragraph
        )
        chunk_paragraphs = F.slice(
            paragraphs, 1, end - start + next_start.isNull().cast("int")
        )
        parts = concat(F.slice("seams", start + 1, end - start), chunk_paragraphs)
        content_hash = xxhash64(
            F.slice("all_lines", first + 1, last - first + 1)["hash"]
        )
        return struct(
            *alias_columns(first_line=first, last_line=last, hash=content_hash),
            F.filter(parts, lambda part: part.hash.isNotNull()).alias("parts"),
        )

    def zip_with_next(
        column: str, combine: Callable[[Column, Column], Column]
    ) -> Column:
        return zip_with(column, F.slice(column, 2, size(column)), combine)

    return (
        docs.select(document_key().alias("key"), line_metadata.alias("all_lines"))
        .withColumn("lines", F.filter("all_lines", lambda line: ~line.blank))
        .withColumn("seams", zip_with_next("lines", build_line_pair))
        .withColumn("starts", array_compact(transform("seams", mark_boundary)))
        .select("key", inline(zip_with_next("starts", build_chunk)))
    )


def _find_duplicate_candidates(chunks: DataFrame, refine: bool) -> DataFrame:
    """Collect each document's line ranges whose hash occurs more than once into ``chunks``."""
    line_range = struct("first_line", "last_line")
    location = struct("key", "first_line")
    is_repeated = (count("*") > 1).alias("recurs")
    with_first = join_group_aggregates(
        chunks, ["hash"], "key", is_repeated, F.min(location).alias("first")
    )
    parts_to_refine = when(location == col("first"), col("parts"))
    flagged = materialize(
        with_first.withColumn("parts", parts_to_refine).drop("first", "hash")
    )
    candidates = flagged.where("recurs")
    if refine:
        parts = flagged.select("key", inline("parts"))
        repeated_parts = join_group_aggregates(
            parts, ["hash"], "key", is_repeated, then=lambda df: df.where("recurs")
        )
        candidates = union_all([candidates, repeated_parts])
    return candidates.groupBy("key").agg(collect_set(line_range).alias("chunks"))


def _chunks_to_keep(chunked: DataFrame, paragraph_words: int) -> DataFrame:
    """Collect each document's first occurrences (by exact text) and short lines into ``kept``."""
    chunk = col("chunk")
    num_lines = chunk.last_line - chunk.first_line + 1
    contents = (
        chunked.select("key", "chunks", split("text", "\n").alias("lines"))
        .select("key", "lines", explode("chunks").alias("chunk"))
        .withColumn(
            "bytes", array_join(F.slice("lines", chunk.first_line + 1, num_lines), "\n")
        )
    )
    location = struct("key", "chunk")
    is_short_line = (num_lines == 1) & (
        regexp_count("bytes", lit(r"\S+")) < paragraph_words
    )
    return (
        contents.groupBy("bytes", when(is_short_line, location))
        .agg(F.min(location).alias("first"))
        .groupBy(col("first.key").alias("key"))
        .agg(collect_list("first.chunk").alias("kept"))
    )


def _remove_duplicate_ranges(
    text: Column, duplicates: Column, min_words: int
) -> Column:
    """Return a struct of the cleaned ``text`` (null if no duplicates) and ``removed`` ranges."""

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_chunks(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), chunks.to_pylist())
        return pa.array(
            [
                _remove_chunks_from_text(*row, min_words) if row[1] else (None, [])
                for row in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    return remove_chunks(when(size(duplicates) > 0, text), duplicates)


def _remove_chunks_from_text(
    text: str, chunks: list[dict], min_words: int
) -> tuple[str, list[tuple[int, int]]]:
    lines = text.split("\n")
    merged_ranges: list[tuple[int, int]] = []
    for first, last in sorted(
        (chunk["first_line"], chunk["last_line"]) for chunk in chunks
    ):
        if merged_ranges and first <= merged_ranges[-1][1] + 1:
            merged_ranges[-1] = (merged_ranges[-1][0], max(last, merged_ranges[-1][1]))
        else:
            merged_ranges.append((first, last))
    removed = [
        (first, last)
        for first, last in merged_ranges
        if sum(len(line.split()) for line in lines[first : last + 1]) >= min_words
    ]
    removed_lines = {
        number for first, last in removed for number in range(first, last + 1)
    }
    return (
        "\n".join(
            line for number, line in enumerate(lines) if number not in removed_lines
        ),
        removed,
    )
