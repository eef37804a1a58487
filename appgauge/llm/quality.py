"""Score document quality using fixed rules and an isolation forest over the rule statistics.

The fixed rules reject documents that are too short or too repetitive. The unsupervised forest
detects the remaining low-quality documents as outliers in their character and word statistics.
Labelled documents are then used to calibrate the anomaly score threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, ceil, col, greatest, lit

from appgauge.execution import ship_package
from appgauge.llm.labels import binary_labels
from appgauge.llm.models.isolation_forest import IsolationForest
from appgauge.llm.rows import sample_by_hash

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Conventional outlier threshold, used when the calibration labels do not cover both classes.
UNCALIBRATED_THRESHOLD = 0.6

# Isolation forest features as (numerator, denominator) pairs. Repeated passages are left to the
# fixed rule, because harmless repetition is rare enough to be flagged as an anomaly.
_FEATURE_RATIOS = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_stops", "n_words"),
    ("n_stutters", "n_words"),
)
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A picklable isolation forest and the anomaly score above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the isolation forest on a sample and calibrate its threshold on all labelled rows.

    Labels are used only for calibration. The threshold minimizes misclassifications among labelled
    rows that pass the fixed rules, taking the middle candidate on ties. Null labels and IDs are
    ignored, and conflicting labels resolve to 1. The model does not depend on the partitioning.

    Args:
        statistics: The output of `with_rule_statistics`.
        labels: ``doc_id`` and ``quality`` (1 for high quality, 0 for low quality).
        max_training_rows: Maximum size of the training sample, drawn by hash from all rows.
    """
    features_df = statistics.select(
        "doc_id",
        _build_feature_array().alias("features"),
        _fails_rules().alias("base_failed"),
    )
    forest = IsolationForest.fit(
        _sample_feature_matrix(features_df, max_training_rows), seed=seed
    )

    labelled_df = features_df.join(binary_labels(labels, "quality"), "doc_id")
    score = _compute_anomaly_score(statistics.sparkSession, forest, col("features"))
    bin_counts = (
        labelled_df.filter(~col("base_failed"))
        .select("label", ceil(score * _THRESHOLD_STEPS).alias("step"))
        .groupBy("label", "step")
        .count()
    )
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_index, count in bin_counts.collect():
        histogram[label, bin_index] = count
    return QualityModel(forest, _find_best_threshold(*histogram))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept`` to the output of `with_rule_statistics`.

    ``base_failed`` flags documents with fewer than 20 words (including null or empty text) or over
    30 percent of their words in repeated windows. A row is ``kept`` if it passes these rules and
    its anomaly score does not exceed the threshold.
    """
    score = _compute_anomaly_score(
        statistics.sparkSession, model.forest, _build_feature_array()
    )
    scored_df = statistics.withColumns(
        {"base_failed": _fails_rules(), "anomaly_score": score}
    )
    is_inlier = col("anomaly_score") <= model.threshold
    return scored_df.withColumn("kept", ~col("base_failed") & is_inlier)


def _sample_feature_matrix(features_df: DataFrame, sample_size: int) -> np.ndarray:
    sample = sample_by_hash(features_df, sample_size, "doc_id", "features").toArrow()
    return _to_feature_matrix(sample["features"].combine_chunks())


def _fails_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def _build_feature_array() -> Column:
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in _FEATURE_RATIOS
        )
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(_FEATURE_RATIOS))


def _compute_anomaly_score(
    spark: SparkSession, forest: IsolationForest, features: Column
) -> Column:
    ship_package(spark)

    @arrow_udf("double")
    def anomaly_score(feature_batch: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly_scores(_to_feature_matrix(feature_batch)))

    return anomaly_score(features)


def _find_best_threshold(
    low_quality_counts: np.ndarray, high_quality_counts: np.ndarray
) -> float:
    """Find the minimum-error threshold from per-class score histograms, using the middle on ties."""
    if not (low_quality_counts.any() and high_quality_counts.any()):
        return UNCALIBRATED_THRESHOLD
    error_counts = (
        low_quality_counts.cumsum()
        + high_quality_counts.sum()
        - high_quality_counts.cumsum()
    )
    best_bins = np.flatnonzero(error_counts == error_counts.min())
    return int(best_bins[len(best_bins) // 2]) / _THRESHOLD_STEPS
