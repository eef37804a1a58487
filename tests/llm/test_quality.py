from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.execution import materialize
from appgauge.llm.labels import held_out
from appgauge.llm.models.isolation_forest import IsolationForest
from appgauge.llm.quality import (
    UNCALIBRATED_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from appgauge.llm.queries import read_table
from appgauge.llm.text_statistics import count_block, with_rule_statistics
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    split_on_whitespace,
    with_conflicting_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(8)}
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int")


FRAGMENTS = [
    "a ",
    "A ",
    "a a a a ",
    "a-rather-long-word ",
    "é#\n",
    "\n",
    " \n",
    "😀\u00a0",
    "\x0b",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=4)
)
def test_statistics_match_reference(texts):
    actual = count_block(pa.array(texts, pa.large_string())).to_pylist()
    assert [tuple(map(row.get, BASE_METRICS)) for row in actual] == [
        *map(plain_statistics, texts)
    ]


def test_handles_edge_case_rows_and_rule_boundaries(spark, no_labels):
    repeated = f"{random_text('twice', 9)} gap {random_text('twice', 9)}"
    boundary_cases = {20: (random_text(1, 19), True), 21: (random_text(1, 20), False)}
    boundary_cases |= {
        22: (f"{repeated} {random_text(2, 41)}", False),
        23: (f"{repeated} {random_text(2, 40)}", True),
    }
    rows = edge_case_rows() + [
        (doc_id, text) for doc_id, (text, _) in boundary_cases.items()
    ]
    stats_df = with_rule_statistics(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    scored_rows = score_quality(
        stats_df, fit_quality_model(stats_df, no_labels)
    ).collect()
    actual = Counter(
        (row.doc_id, row.counted, *(row[name] for name in BASE_METRICS))
        for row in scored_rows
    )
    assert actual == Counter(
        (doc_id, "mine", *plain_statistics(text)) for doc_id, text in rows
    )
    assert all(
        row.base_failed == boundary_cases[row.doc_id][1]
        for row in scored_rows
        if row.doc_id in boundary_cases
    )
    assert not any(row.kept for row in scored_rows if row.base_failed or not row.text)


def test_detects_low_quality_document_without_labels(spark, no_labels):
    rows = [(index, random_text(index, 200)) for index in range(300)]
    rows.append((-1, "$$$ ".join(random_text(0, 99).upper())))
    stats_df = with_rule_statistics(make_documents_df(spark, rows))
    model = fit_quality_model(stats_df, no_labels)
    outlier = (
        score_quality(stats_df, model).orderBy("anomaly_score", ascending=False).first()
    )
    assert (
        model.threshold == UNCALIBRATED_THRESHOLD < outlier.anomaly_score
        and outlier.doc_id == -1
    )


def test_calibrated_threshold_generalizes_to_holdout_set(spark, large_sample_dir):
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    stats_df = materialize(with_rule_statistics(docs).drop("text"))
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, labels.filter(~held_out()))
    )
    holdout_df = scored_df.filter("not base_failed").join(
        labels.filter(held_out()), "doc_id"
    )
    confusion_matrix = row_multiset(holdout_df, "quality", "kept")
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]


def test_labels_affect_only_threshold_and_ties_resolve_to_midpoint(spark):
    rows = [(index, random_text(index, 60)) for index in range(400)]
    rows.append((-1, random_text(0, 60).upper().replace(" ", "$$$ ")))
    stats_df = materialize(with_rule_statistics(make_documents_df(spark, rows)))
    labels = stats_df.selectExpr("doc_id", "int(doc_id >= 0) AS quality")
    few_labels_model, many_labels_model = (
        fit_quality_model(stats_df, labels.filter(f"doc_id < {n}")) for n in (1, 300)
    )
    assert np.array_equal(
        few_labels_model.forest.trees.threshold,
        many_labels_model.forest.trees.threshold,
    )
    outlier, inlier = (
        score_quality(stats_df, few_labels_model).orderBy("doc_id").take(2)
    )
    assert few_labels_model.threshold == pytest.approx(
        (outlier.anomaly_score + inlier.anomaly_score) / 2, abs=0.002
    )


def test_anomaly_scores_match_reference_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(32, 3))
    forest = IsolationForest.fit(rows, count=5)

    def average_path_length(size):
        return 2 * sum(1 / n for n in range(1, size)) - 2 * (size - 1) / size

    def path_length(row, tree, node=1, samples=rows):
        if node >= 32 or np.isinf(threshold := forest.trees.threshold[tree, node]):
            return average_path_length(len(samples))
        feature = forest.trees.feature[tree, node]
        is_right = row[feature] > threshold
        child_samples = samples[(samples[:, feature] > threshold) == is_right]
        return 1 + path_length(row, tree, 2 * node + is_right, child_samples)

    path_lengths = np.array(
        [np.mean([path_length(row, tree) for tree in range(5)]) for row in rows]
    )
    assert forest.anomaly_scores(rows) == pytest.approx(
        2 ** (-path_lengths / average_path_length(32))
    )


def test_handles_empty_input(spark, no_labels):
    stats_df = with_rule_statistics(make_documents_df(spark, []))
    assert (
        score_quality(stats_df, fit_quality_model(stats_df, no_labels)).collect() == []
    )
