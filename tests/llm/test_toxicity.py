import pickle
import re
from collections import Counter
from itertools import combinations, permutations
from math import exp, log, log1p
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from appgauge.execution import materialize
from appgauge.llm import queries
from appgauge.llm.interactions import add_gradients, find_interacting_terms
from appgauge.llm.labels import binary_labels, held_out
from appgauge.llm.models.factorization_machine import FactorizationMachine, SparseRows
from appgauge.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from appgauge.llm.training_sample import sample_distinct_texts
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Synthetic terms: an insult is toxic only if it co-occurs with a group name; a slur is always toxic.
SLUR = "grubnik"
INSULTS = ["snarfy", "glumpish", "drabble"]
GROUPS = ["quorians", "wendlers", "yaxites"]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def paired(spark):
    """Return documents and labels whose insult/group term pairs are not linearly separable."""
    rng, rows, labels = Random(1), [], []
    for doc_id in range(1200):
        first, second = rng.sample(INSULTS + GROUPS, 2)
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 15)} {first} {random_text(-doc_id, 5)} {second}",
            )
        )
        labels.append((doc_id, int((first in INSULTS) != (second in INSULTS))))
    rows += [(doc_id, random_text(doc_id, 20)) for doc_id in range(1200, 2400)]
    labels += [(doc_id, 0) for doc_id in range(1200, 2400)]
    rows += [
        (doc_id, f"{random_text(doc_id, 20)} {SLUR}") for doc_id in range(2400, 2490)
    ]
    labels += [(doc_id, 1) for doc_id in range(2400, 2490)]
    return make_documents_df(spark, rows), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(paired):
    docs_df, labels_df = paired
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df.filter("doc_id % 3 > 0")),
    )


def test_learns_interactions_that_linear_model_misses(paired, model):
    docs_df, labels_df = paired

    def count_misclassified(fitted):
        scored_df = score_toxicity(docs_df, fitted).join(
            labels_df.filter("doc_id % 3 = 0"), "doc_id"
        )
        return scored_df.filter(
            (col("score") >= THRESHOLD) != (col("toxic") == 1)
        ).count()

    assert count_misclassified(model) <= 4
    assert (
        count_misclassified(
            fit_toxicity(docs_df, labels_df.filter("doc_id % 3 > 0"), rank=0)
        )
        > 100
    )


def test_learns_interactions_without_main_effects(paired):
    docs_df, labels_df = (df.filter("doc_id < 1200") for df in paired)
    fitted = fit_toxicity(docs_df, labels_df.filter("doc_id % 3 > 0"))
    scored_df = score_toxicity(docs_df, fitted).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    assert (
        scored_df.filter((col("score") >= THRESHOLD) != (col("toxic") == 1)).count()
        <= 4
    )


def test_finds_interacting_term_in_large_vocabulary_and_none_for_standalone_marker(
    spark,
):
    has_term = np.random.default_rng(0).random((6000, 2500)) < 0.3
    columns = {
        "text_hash": np.arange(len(has_term)),
        "terms": [np.flatnonzero(row).astype(np.int32) for row in has_term],
        "label": ((has_term[:, 3] & has_term[:, 2400]) | has_term[:, 700]).astype(
            np.int32
        ),
        "score": np.where(has_term[:, 700], 0.99, 0.3 * has_term[:, 3]),
    }
    is_known = np.isin(np.arange(2500), [3, 700])
    is_interacting = find_interacting_terms(
        materialize(spark.createDataFrame(pa.table(columns))), is_known
    )
    assert np.flatnonzero(is_interacting).tolist() == [2400]


def test_factor_gradient_matches_pairwise_sum():
    terms = [[0, 1, 3], [1, 2], [], [3]]
    residuals = np.array([0.8, -0.4, 0.5, -0.1])
    batch = pa.record_batch(
        {"terms": terms, "label": [1, 0, 1, 0], "score": [0.2, 0.4, 0.5, 0.1]}
    )
    factors = np.random.default_rng(0).normal(size=(2, 4))
    gradient_sums = np.zeros((2, 4, 2))
    add_gradients(gradient_sums, batch, factors)
    pair_residuals = np.zeros((4, 4))
    for doc_terms, residual in zip(terms, residuals):
        for pair in permutations(doc_terms, 2):
            pair_residuals[pair] += residual / len(doc_terms)
    assert gradient_sums[0] == pytest.approx(pair_residuals @ factors.T)


def test_factorized_prediction_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(2, 4))
    fm = FactorizationMachine(np.array([0.3]), weights, factors)
    x = rng.random(4)
    interactions = np.triu(fm.factors.T @ fm.factors * np.outer(x, x), 1).sum() / 4
    expected = 1 / (1 + np.exp(-(0.3 + fm.weights @ x + interactions)))
    row = SparseRows(1, np.zeros(4, int), np.arange(4), x)
    assert fm.predict(row) == pytest.approx([expected])


def reference_score(model, text):
    """Score a text by looping over words and pairs, reusing only the library's word hashing."""
    terms = model.terms
    fm = model.machine
    words = re.findall("[a-z0-9]+", text.lower())
    word_terms = [
        terms.held(pa.array([word], pa.large_string()))[0].as_py() for word in words
    ]
    values = {
        term: value
        for term, count in Counter(sum(word_terms, [])).items()
        if (value := 1 + log(count / (1 + 4 * terms.rates[term] * len(words)))) > 0
    }
    marker_counts = [
        sum(term in values and terms.is_marker[term] for term in ids)
        for ids in word_terms
    ]
    max_markers = max(
        (sum(marker_counts[start : start + 100]) for start in range(len(words))),
        default=0,
    )
    x = {0: len(words) / (len(words) + 1000), 1: 2 * log1p(max_markers)}
    x |= {term + 2: value for term, value in values.items()}
    factors = fm.factors.T
    interactions = sum(
        factors[a] @ factors[b] * x[a] * x[b] for a, b in combinations(x, 2)
    ) / len(x)
    return 1 / (
        1 + exp(-fm.bias[0] - sum(fm.weights[a] * x[a] for a in x) - interactions)
    )


def test_scores_match_reference_implementation(spark, model):
    rng = Random(2)
    predictive_words = [SLUR, SLUR.upper(), f"{SLUR}s,", *INSULTS, *GROUPS]
    rows = [(0, "")]
    for doc_id in range(1, 40):
        words = ["plain"] * rng.choice((3, 40, 400)) + rng.choices(
            predictive_words, k=doc_id % 7
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    scores = dict(
        score_toxicity(make_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(model, text) for doc_id, text in rows}
    )


def test_keeps_edge_case_rows_and_detects_slur_at_end_of_long_text(spark, model):
    toxic_row = (77, f"{random_text(77, 30_000)} {SLUR.upper()}!")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), toxic_row])
    )
    filtered_df = drop_toxic(docs_df, pickle.loads(pickle.dumps(model)))
    assert row_multiset(filtered_df, "doc_id", "text", "score") == Counter(
        (*row, "mine") for row in edge_case_rows()
    )


def test_marker_density_is_computed_per_window_within_each_document(model):
    filler = random_text("filler", 200)
    texts = [
        f"{filler} {SLUR} {SLUR}",
        f"{SLUR} {filler} {SLUR}",
        f"{SLUR} {filler}",
        filler,
    ]
    batch_scores = model.scores(pa.array(texts, pa.large_string())).to_pylist()
    row_scores = [
        model.scores(pa.array([text], pa.large_string()))[0].as_py() for text in texts
    ]
    assert batch_scores == pytest.approx(row_scores)
    features = model.terms.rows(pa.array(texts, pa.large_string()))
    adjacent, distant, single, absent = features.value[features.feature == 1]
    assert adjacent > distant == single > absent == 0


def test_fit_is_invariant_to_partitioning_and_duplicate_or_null_labels(
    spark, paired, model
):
    docs_df, labels_df = paired
    noisy_df = labels_df.union(labels_df).union(
        make_labels_df(spark, [(None, 1), (1, None), (10**6, 1)])
    )
    refitted = fit_toxicity(
        docs_df.repartition(5), noisy_df.filter("doc_id % 3 > 0 or doc_id is null")
    )
    assert np.array_equal(refitted.machine.factors, model.machine.factors)


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0), (1, 0)], [(5, 1), (-8, 1)]])
def test_drops_no_rows_with_empty_or_single_class_labels(spark, labels):
    docs_df = make_documents_df(spark, edge_case_rows())
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    ).count() == len(edge_case_rows())


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("sample", "recall"), [("sample_dir", 0.8), ("large_sample_dir", 0.9)]
)
def test_holdout_recall_and_false_positive_rate_by_sample_size(
    spark, request, sample, recall
):
    data_dir = request.getfixturevalue(sample)
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = row_multiset(scored_df, "toxic", "predicted")
    assert confusion[1, 1] >= recall * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.005 * confusion[0, 0]


def test_feature_selection_keeps_all_predictive_terms(spark):
    # 1,500 synthetic slurs, each too short to share a stem with another.
    slurs = [f"x{number:03x}" for number in range(1500)]
    rng = Random(2)
    rows = [(doc_id, " ".join(rng.sample(slurs, 50))) for doc_id in range(600)]
    rows += [(doc_id, random_text(doc_id, 200)) for doc_id in range(600, 1800)]
    labels_df = make_labels_df(
        spark, ((doc_id, int(doc_id < 600)) for doc_id, _ in rows)
    )
    terms = fit_toxicity(make_documents_df(spark, rows), labels_df).terms
    features = terms.rows(pa.array(slurs, pa.large_string()))
    assert np.count_nonzero(features.value[features.feature == 1]) == len(slurs)


@pytest.mark.parametrize(
    "changed", [0, 0.002, 0.05], ids=["exact", "near", "less near"]
)
def test_duplicates_of_long_toxic_text_do_not_degrade_recall(
    spark, sample_dir, changed
):
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    labels_df = queries.read_table(spark, sample_dir, "labels").select(
        "doc_id", "toxic"
    )
    train_labels_df = labels_df.filter(~held_out())
    toxic_df = docs_df.join(train_labels_df.filter("toxic = 1"), "doc_id")
    words = toxic_df.orderBy(length("text").desc()).first().text.split(" ")
    rng = Random(3)
    ids = range(10**6, 10**6 + train_labels_df.count() // 2)
    texts = (" ".join(word for word in words if rng.random() >= changed) for _ in ids)
    fitted = fit_toxicity(
        docs_df.union(make_documents_df(spark, zip(ids, texts))),
        train_labels_df.union(make_labels_df(spark, ((doc_id, 1) for doc_id in ids))),
    )
    scored_df = score_toxicity(docs_df, fitted).join(
        labels_df.filter(held_out()), "doc_id"
    )
    confusion = row_multiset(scored_df, "toxic", col("score") >= THRESHOLD)
    assert confusion[1, True] >= 0.8 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] <= 0.005 * confusion[0, False]


def test_sampling_deduplicates_texts_and_keeps_near_duplicates_with_different_labels(
    spark,
):
    text = random_text("copied", 200)
    rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(6)]
    rows += [(6, "One"), (7, "Two"), (8, text)]
    rows += [(doc_id, f"{text} {SLUR}") for doc_id in range(9, 300)]
    labels_df = make_labels_df(spark, ((doc_id, int(doc_id > 9)) for doc_id, _ in rows))
    sample_df = sample_distinct_texts(
        make_documents_df(spark, rows), binary_labels(labels_df, "toxic"), 10
    )
    expected = Counter((text, int(doc_id == 9)) for doc_id, text in rows[:10])
    assert row_multiset(sample_df, "text", "label") == expected
