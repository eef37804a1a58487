"""Queries that run each operator on a corpus directory and return compact, verifiable rows.

The directory contains ``documents``, ``pages``, ``benchmark``, ``labels``, ``embeddings`` and
``conversations``, each as a Parquet file or directory named ``<table>.parquet``.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
)

from appgauge.execution import materialize, create_scratch_dir
from appgauge.llm.angle_index import build_index
from appgauge.llm.best_fit import split_documents, place_pieces
from appgauge.llm.decontamination import find_contamination
from appgauge.llm.hard_negatives import mine_hard_negatives
from appgauge.llm.labels import held_out
from appgauge.llm.license_templates import BASE_PHRASES
from appgauge.llm.licenses import scan_licenses
from appgauge.llm.line_dedup import remove_repeated_chunks
from appgauge.llm.packing import pack_documents
from appgauge.llm.pages.extraction import extract_main_text, fit_extractor
from appgauge.llm.pages.layouts import generate_synthetic_pages
from appgauge.llm.prefix_trie import build_trie, compute_terminal_digests
from appgauge.llm.quality import fit_quality_model, score_quality
from appgauge.llm.sharding import assign_shards
from appgauge.llm.simhash import find_near_duplicate_groups
from appgauge.llm.text_statistics import with_rule_statistics
from appgauge.llm.token_store import read_token_store, write_token_store
from appgauge.llm.tokenization import TOKEN_DTYPE, get_tokenizer_path
from appgauge.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

SHARDS = 40
PACKING_END_ID = 1
STORE_END_ID = 0
BEST_FIT_END_ID = 2
ANCHOR_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the text and the removed line ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed_lines = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda n, span: n + span.last_line - span.first_line + 1,
    )
    return remove_repeated_chunks(docs).select(
        "doc_id", "text", n_removed_lines.alias("n_removed_lines"), "removed"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the built-in layouts."""
    model = fit_extractor(generate_synthetic_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 row-balanced shards with each document's size, checksum and location.

    Sizes include a 16-byte record header. ``grown_shard`` is null because adding a shard requires
    a full reassignment when shards are balanced by row count.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS, order=struct("doc_id", "text_crc32")).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs, get_tokenizer_path(), PACKING_END_ID)
    ).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids so that a data loader can verify them."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "rank",
        "token_ids",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of the three most common phrases.

    ``score`` is the coverage of the best-matching template, or 0 if none matches.
    """
    base_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(base_names))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_sorted_distinct(col("base.label")).alias("base_labels"),
        _join_sorted_distinct(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main rule statistics, anomaly score and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_rule_statistics(docs).drop("text"))
    model = fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    return score_quality(statistics, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store, and checksum each as it is read back."""
    path = f"{create_scratch_dir(spark, 'tokens')}/store"
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, path, get_tokenizer_path(), STORE_END_ID)
    checksum_udf = arrow_udf(_compute_checksums, "long")
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", checksum_udf("token_ids").alias("ids_crc32")
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Mine training triplets from all given ``embeddings``, using every 50th id as an anchor."""
    return mine_hard_negatives(
        build_index(vectors), col("vec_id") % ANCHOR_INTERVAL == 0
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed position and checksum of each document, or of each piece if it is split."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_documents(docs, get_tokenizer_path(), BEST_FIT_END_ID)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the conversation trie's nodes, each with a digest of the members that end there."""
    nodes, terminals, _ = build_trie(turns, conversations)
    digest_or_default = coalesce("ends_sha256", sha2(lit(""), 256))
    nodes_with_digests = nodes.join(compute_terminal_digests(terminals), "node", "left")
    return nodes_with_digests.withColumn("ends_sha256", digest_or_default).drop("node")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype(TOKEN_DTYPE)
    offsets = token_ids.offsets.to_pylist()
    bounds = zip(offsets, offsets[1:])
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
