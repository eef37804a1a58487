"""Detect license text by diagonal voting, as in sequence alignment (Pearson and Lipman, 1988).

Each word n-gram in a document is joined on its hash to an index of template n-grams. A hit votes
for its *diagonal*: its document position minus its template position. An exact copy of a template
puts all votes on one diagonal, while an insertion or deletion shifts later votes to a nearby one.
Neighbouring diagonals are merged into a span, which is then verified against the actual words.

Texts are scanned once, in Spark's generated code. A Bloom filter, bounded in size regardless of the
number of templates, limits the scan output to likely hits and their n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from appgauge.execution import materialize
from appgauge.llm.hash_filter import with_may_match
from appgauge.llm.license_templates import TEMPLATES, Template
from appgauge.llm.rows import document_key
from appgauge.operators.skew import salted_join

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Each row emits an extra sentinel position so that rows without hits are preserved.
_ROW_SENTINEL = -1
_TEMPLATE_COLUMNS = (
    "template",
    "label",
    "template_words",
    "min_coverage",
    "max_drift",
    "key_places",
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching a template for each input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A span is
    ``(start, end, template, label, coverage)``, where the word offsets are 0-based and
    end-exclusive, and ``coverage`` is the fraction of template words matched. Spans are sorted and
    may overlap. Each occurrence of a phrase is a separate span. Null or empty texts have no spans.

    Args:
        ngram_size: Number of words per n-gram. Every template must have at least this many words.
    """
    template_index = materialize(
        _build_template_index(docs.sparkSession, templates, ngram_size)
    )
    ngram = when(col("may_match"), F.slice("words", col("position") + 1, ngram_size))
    scanned = materialize(
        with_may_match(_explode_ngrams(docs, ngram_size), template_index, "hash")
        .filter(col("may_match") | (col("position") == _ROW_SENTINEL))
        .select("key", "position", "n_words", "hash", ngram.alias("gram"))
    )
    hits = salted_join(
        scanned.filter("hash IS NOT NULL"), template_index, ["hash"], "key"
    )
    spans = _verify_spans(_merged(_count_diagonal_votes(hits, ngram_size)), ngram_size)
    word_counts = scanned.filter(col("position") == _ROW_SENTINEL).select(
        "key", "n_words"
    )
    return word_counts.join(spans, "key", "left").select(
        "key.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], size: int
) -> DataFrame:
    if not templates or len({template.name for template in templates}) < len(templates):
        raise ValueError("Templates are needed, each with a name of its own")
    rows = []
    for template in templates:
        words = _split_words(template.text)
        if len(words) < size:
            raise ValueError(f"Template {template.name} has fewer than {size} words")
        # A single insertion or deletion may be as long as the total allowance for missing words.
        max_drift = int(len(words) * (1 - template.min_coverage))
        metadata = (
            template.name,
            template.label,
            len(words),
            float(template.min_coverage),
            max_drift,
        )
        metadata += (_key_phrase_positions(template, size),)
        rows += (
            dict(
                zip(_TEMPLATE_COLUMNS, metadata),
                place=pos,
                expected=words[pos : pos + size],
            )
            for pos in range(len(words) - size + 1)
        )
    ngram_hash = xxhash64(*(get("expected", index) for index in range(size)))
    columns = {"hash": ngram_hash, "key_places": col("key_places").cast("array<long>")}
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumns(columns)


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _key_phrase_positions(template: Template, size: int) -> list[int]:
    """Return the positions of the key phrase's n-grams within the template."""
    words = _split_words(template.text)
    phrase = _split_words(template.key_phrase)
    for start in range(len(words)):
        if words[start : start + len(phrase)] == phrase and not 0 < len(phrase) < size:
            return list(range(start, start + len(phrase) - size + 1))
    raise ValueError(
        f"The key phrase of {template.name} must be {size} or more of its words"
    )


def _explode_ngrams(docs: DataFrame, size: int) -> DataFrame:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    tokenized = docs.select(
        document_key().alias("key"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    )
    last = greatest(F.size("words") - size, lit(_ROW_SENTINEL))
    position = col("position")
    ngram_hash = xxhash64(*(get("words", position + index) for index in range(size)))
    return tokenized.withColumn(
        "position", explode(sequence(lit(_ROW_SENTINEL), last))
    ).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "hash": when(position != _ROW_SENTINEL, ngram_hash),
        }
    )


def _count_diagonal_votes(hits: DataFrame, size: int) -> DataFrame:
    """Collect votes per diagonal. Drop single votes as noise unless the template has one n-gram."""
    vote = struct("position", "place", "gram", "expected")
    return (
        hits.groupBy(
            "key",
            *_TEMPLATE_COLUMNS,
            (col("position") - col("place")).alias("diagonal"),
        )
        .agg(collect_set(vote).alias("votes"))
        .filter(F.size("votes") >= least(lit(2), col("template_words") - size + 1))
    )


def _merged(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most ``max_drift`` apart into bands, combining their votes."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    within_drift = col("diagonal") - lag("diagonal").over(window) <= col("max_drift")
    return (
        diagonals.withColumn("opens", when(within_drift, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy("key", *_TEMPLATE_COLUMNS, "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verify_spans(bands: DataFrame, size: int) -> DataFrame:
    """Discard hash collisions and return each document's ``spans`` that meet ``min_coverage``."""
    covered = flatten(
        transform("votes.place", lambda pos: sequence(pos, pos + size - 1))
    )
    span = struct(
        array_min("votes.position").cast("long").alias("start"),
        (array_max("votes.position").cast("long") + size).alias("end"),
        "template",
        "label",
        "coverage",
    )
    return (
        bands.withColumn(
            "votes", F.filter("votes", lambda vote: vote.gram == vote.expected)
        )
        .withColumn("coverage", F.size(array_distinct(covered)) / col("template_words"))
        .filter(col("coverage") >= col("min_coverage"))
        .filter(F.size(array_except("key_places", "votes.place")) == 0)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
