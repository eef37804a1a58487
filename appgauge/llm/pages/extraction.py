"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Per-node predictions
can be inconsistent: a paragraph may look like article text while its enclosing comment section
does not. Decoding selects the most likely set of nodes that includes every selected node's parent.

Extraction runs in a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from appgauge.execution import ship_package
from appgauge.llm.models.boosted_trees import fit_boosted_trees
from appgauge.llm.models.trees import TreeEnsemble
from appgauge.llm.pages.dom import InlineSpan, collapse_whitespace
from appgauge.llm.pages.features import DomForest, extract_node_features
from appgauge.llm.rows import sample_by_hash
from appgauge.llm.words import to_list_array
from appgauge.llm.workers import iter_row_blocks, make_text_udf


def fit_extractor(
    labelled_df: DataFrame, max_training_pages: int = 4000, nodes_per_page: int = 30
) -> TreeEnsemble:
    """Train an extractor on pages with ``html`` and their main ``text``, one block per line.

    Rows with a null in either column are dropped, and duplicates are kept. The model is picklable
    and does not depend on how the input is partitioned. `layouts.generate_synthetic_pages`
    provides a starter training set.

    Args:
        max_training_pages: Maximum number of pages to sample by hash.
        nodes_per_page: Maximum number of nodes to sample from each page.
    """
    ship_package(labelled_df.sparkSession)
    pages = labelled_df.select("html", "text", xxhash64("html", "text")).toDF(
        "html", "text", "page"
    )
    nodes = (
        sample_by_hash(pages.dropna(), max_training_pages, "page")
        .repartition(labelled_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            partial(_generate_labelled_nodes, nodes_per_page),
            "page long, label int, features array<float>",
        )
        .toArrow()
        .sort_by("page")
    )
    if not len(nodes):
        raise ValueError("There are no labelled pages to learn from")
    features = (
        nodes["features"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    return fit_boosted_trees(features, nodes["label"].to_numpy())


def extract_main_text(pages: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add a ``text`` column with the article from ``html``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. A line break
    ends a block. Hidden elements are dropped, and inline ads or notices are removed without
    splitting their block. A null or empty page, or one with no article, yields an empty string.
    Malformed markup and unclosed elements never raise an error.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(main_texts, model), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_texts(model: TreeEnsemble, pages: pa.Array) -> pa.Array:
    """Return the main text of each page in a batch."""
    lines: list[list[str]] = [[] for _ in range(len(pages))]
    if lines:
        forest = DomForest(pages.to_pylist())
        is_selected = decode(forest, model.total(extract_node_features(forest)))
        is_block = forest.is_a("text") & ~forest.is_a("phrase")[forest.parent]
        for node in np.flatnonzero(is_block & is_selected[forest.parent]).tolist():
            if line := _join_selected_text(forest, node, is_selected):
                lines[forest.page[node]].append(line)
    return pa.array(map("\n".join, lines), pa.string())


def _join_selected_text(
    forest: DomForest, block: int, is_selected: np.ndarray | dict[int, bool]
) -> str:
    """Concatenate the selected parts of a block's direct text and its inline spans."""
    if not forest.pieces[block]:
        return forest.texts[block] if is_selected[block] else ""
    spans = (
        InlineSpan(block, p) if isinstance(p, str) else p for p in forest.pieces[block]
    )
    return collapse_whitespace(text for node, text in spans if is_selected[node])


def _match_main_content_nodes(
    forest: DomForest, target_lines: list[set[str]]
) -> np.ndarray:
    """Return a mask of the blocks and inline spans that make up each page's ``target_lines``."""
    is_main = np.zeros(len(forest.node), bool)
    is_block = forest.is_a("text") & ~forest.is_a("phrase")[forest.parent]
    for block in np.flatnonzero(is_block).tolist():
        span_nodes = [
            piece.node
            for piece in forest.pieces[block]
            if isinstance(piece, InlineSpan)
        ]
        for include_spans in (False, True):
            selection = {block: True} | dict.fromkeys(span_nodes, include_spans)
            if (
                _join_selected_text(forest, block, selection)
                in target_lines[forest.page[block]]
            ):
                is_main[[*selection]] = [*selection.values()]
    return is_main


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds and includes each selected node's parent.

    Ties go to the smallest set: a subtree that contributes exactly zero is excluded.
    """
    subtree_scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    is_selected = subtree_scores > 0
    for level in forest.levels:
        is_selected[level] &= is_selected[forest.parent[level]]
    return is_selected


def _generate_labelled_nodes(
    per_page: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, pages in iter_row_blocks(batches, "html"):
        forest, page_hashes = DomForest(pages.to_pylist()), batch["page"].to_numpy()
        target_lines = [
            set(text.split("\n")) - {""} for text in batch["text"].to_pylist()
        ]
        nodes_by_page = np.split(forest.node, np.flatnonzero(forest.depth == 0)[1:])
        sampled_nodes = np.concatenate(
            [
                np.random.default_rng(seed).permutation(page_nodes)[:per_page]
                for seed, page_nodes in zip(page_hashes.view(np.uint64), nodes_by_page)
            ]
        )
        features = extract_node_features(forest)[sampled_nodes]
        yield pa.record_batch(
            {
                "page": page_hashes[forest.page[sampled_nodes]],
                "label": (
                    forest.below(_match_main_content_nodes(forest, target_lines)) > 0
                )[sampled_nodes].astype(np.int32),
                "features": to_list_array(
                    features.ravel(), np.full(len(sampled_nodes), features.shape[1])
                ),
            }
        )
