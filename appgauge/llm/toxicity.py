"""Score toxicity with a factorization machine over hashed terms.

A text's terms are its words and their stems, hashed into buckets. The model learns a linear weight
and a latent factor per term, which captures pairwise interactions: an insult together with a
mention of a group can score higher than the two separately, which a linear model cannot express.

Spark counts terms in a bounded sample of labelled documents, and an initial model is fitted on the
terms overrepresented in toxic texts. Every frequent term then gets a latent factor, and terms whose
factors explain the initial model's residuals are added. Scoring is a single scan with no shuffle.

Terms that rarely occur outside toxic texts are *markers*, and an extra feature counts them all.
Without it, a model trained on few labels would overfit to the handful of markers that happen to
cover its sample and miss texts that contain only the others.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from appgauge.execution import materialize, ship_package
from appgauge.llm.interactions import MIN_EVIDENCE, find_interacting_terms
from appgauge.llm.labels import binary_labels
from appgauge.llm.models.factorization_machine import FactorizationMachine, SparseRows
from appgauge.llm.training_sample import sample_distinct_texts
from appgauge.llm.words import ALPHANUMERIC, Words, to_list_array
from appgauge.llm.workers import iter_text_blocks, make_text_udf

log = logging.getLogger(__name__)

THRESHOLD = 0.7

_BUCKET_BITS = 23
# Stems are fixed-length byte prefixes. They let the model generalize across a word's inflections.
_STEM_BYTES = (4, 5, 6, 7, 8)
# G-test critical values for p = 0.05 and p = 0.0001.
_MIN_PRESENCE_EVIDENCE = 3.84
_MIN_RATE_EVIDENCE = 15.13
# Below this document frequency, no latent factor can reach the evidence threshold.
_MIN_DOC_FREQUENCY = MIN_EVIDENCE**2
# A marker is at least this many times as frequent in toxic text as in non-toxic text.
_MARKER_RATIO = 10
_PASSAGE_WORDS = 100
# Sentinel bucket covering every word, so totals are computed in the same aggregation.
_ALL_WORDS_BUCKET = -1
_LENGTH, _MARKERS, _FIRST_TERM = range(3)
_SPARSE_VECTOR_TYPE = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class TermVocabulary:
    """Ordered hash buckets used as features, following the text length and marker count features.

    Attributes:
        rates: Each bucket's per-word frequency in non-toxic text. It is 0 for interaction terms
            other than markers, so they contribute regardless of how common they are.
        is_marker: Whether each bucket contributes to the marker count.
    """

    buckets: np.ndarray
    rates: np.ndarray
    is_marker: np.ndarray

    def __len__(self) -> int:
        return _FIRST_TERM + len(self.buckets)

    def __getitem__(self, mask: np.ndarray) -> TermVocabulary:
        return TermVocabulary(
            self.buckets[mask], self.rates[mask], self.is_marker[mask]
        )

    def __reduce__(self) -> tuple:
        return TermVocabulary, (self.buckets, self.rates, self.is_marker)

    @cached_property
    def _feature_of(self) -> np.ndarray:
        lookup = np.zeros(1 << _BUCKET_BITS, np.min_scalar_type(len(self)))
        lookup[self.buckets] = np.arange(_FIRST_TERM, len(self))
        return lookup

    def held(self, texts: pa.Array) -> pa.Array:
        """Return the indices into ``buckets`` of the terms present in each text."""
        words = Words(texts, ALPHANUMERIC)
        word_idx, bucket = _hash_terms(words)
        flat_idx = np.unique(
            words.owners[word_idx] * len(self) + self._feature_of[bucket]
        )
        row, feature = np.divmod(flat_idx[flat_idx % len(self) > 0], len(self))
        positions = (feature - _FIRST_TERM).astype(np.int32)
        return to_list_array(positions, np.bincount(row, minlength=len(texts)))

    def rows(self, texts: pa.Array) -> SparseRows:
        """Build sparse features from log-scaled term counts, discounted by their expected counts.

        Markers are counted in the passage that has the most. This keeps a long text from scoring
        as toxic through scattered matches, or as non-toxic because its length dilutes them.
        """
        words = Words(texts, ALPHANUMERIC)
        word_idx, bucket = _hash_terms(words)
        feature = self._feature_of[bucket]
        in_vocab = np.flatnonzero(feature)
        word_idx = word_idx[in_vocab]
        feature = feature[in_vocab]
        flat_idx, inverse, counts = np.unique(
            words.owners[word_idx] * len(self) + feature,
            return_inverse=True,
            return_counts=True,
        )
        row, feature = np.divmod(flat_idx, len(self))
        expected_counts = self.rates[feature - _FIRST_TERM] * words.counts[row]
        value = 1 + np.log(counts / (1 + 4 * expected_counts))
        is_positive = value > 0
        marker_idx = word_idx[
            (is_positive & self.is_marker[feature - _FIRST_TERM])[inverse]
        ]
        length_feature = words.counts / (words.counts + 1000)
        marker_feature = 2 * np.log1p(_max_count_per_passage(words, marker_idx))
        return SparseRows(
            len(texts),
            np.concatenate([np.tile(np.arange(len(texts)), 2), row[is_positive]]),
            np.concatenate(
                [np.repeat([_LENGTH, _MARKERS], len(texts)), feature[is_positive]]
            ),
            np.concatenate([length_feature, marker_feature, value[is_positive]]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted, picklable model that takes about 60 bytes per term."""

    terms: TermVocabulary
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.machine.predict(self.terms.rows(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a model on documents labelled ``toxic`` 1 or 0 in ``labels``, using only their text.

    Null labels and ids are ignored, conflicting labels resolve to 1, and exact and near duplicates
    count once. The toxic class never has more total weight than the non-toxic class. Single-class
    labels, such as a list of reported documents, therefore log a warning and produce a model that
    scores no text above 0.5. The model does not depend on how the input is partitioned.

    Args:
        max_training_rows: Maximum size of the training sample, which is drawn by text hash.
        rank: Dimension of the latent factors. A rank of 0 gives a linear model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = sample_distinct_texts(
        docs, binary_labels(labels, "toxic"), max_training_rows
    )
    candidates, is_toxic_term = _select_frequent_terms(sample)
    model = _fit_model(sample, candidates[is_toxic_term], rank)
    if not (rank and len(candidates.buckets)):
        return model
    terms_col = make_text_udf(spark, candidates.held, "array<int>")("text").alias(
        "terms"
    )
    scored = sample.select(
        "text_hash",
        "label",
        _build_score_column(sample, model).alias("score"),
        terms_col,
    )
    is_interacting = (
        find_interacting_terms(materialize(scored), is_toxic_term)
        & ~candidates.is_marker
    )
    vocab = replace(candidates, rates=candidates.rates * ~is_interacting)[
        is_toxic_term | is_interacting
    ]
    return _fit_model(sample, vocab, rank) if is_interacting.any() else model


def _fit_model(sample: DataFrame, vocab: TermVocabulary, rank: int) -> ToxicityModel:
    features_udf = make_text_udf(
        sample.sparkSession,
        lambda texts: _sparse_rows_to_arrow(vocab.rows(texts)),
        _SPARSE_VECTOR_TYPE,
    )
    table = (
        sample.withColumn("x", features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("text_hash")
    )
    features = _sparse_rows_from_arrow(table["x"].combine_chunks())
    targets = table["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        log.warning(
            "Without both toxic and harmless labels, no text will count as toxic"
        )
    return ToxicityModel(
        vocab, FactorizationMachine.fit(features, targets, len(vocab), rank)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Null or empty texts get the model's base rate."""
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.scores, "double")("text")


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every term occurrence."""
    stems = [words.stems(size) for size in _STEM_BYTES]
    word_idx = np.concatenate(
        [np.arange(len(words.starts)), *(idx for idx, _ in stems)]
    )
    hashes = np.concatenate([words.hashes, *(stem_hashes for _, stem_hashes in stems)])
    return word_idx, (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _max_count_per_passage(words: Words, word_idx: np.ndarray) -> np.ndarray:
    """Return each text's maximum count of ``word_idx`` entries in a passage-sized sliding window."""
    word_idx = np.sort(word_idx)
    text_idx = words.owners[word_idx]
    # Pad between texts by one passage length so that no window spans two texts.
    positions = word_idx + text_idx * _PASSAGE_WORDS
    window_counts = np.searchsorted(positions, positions + _PASSAGE_WORDS) - np.arange(
        len(positions)
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_idx, window_counts)
    return max_counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document (``held``) and term (``uses``) frequencies per bucket and label."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_blocks(
                batch["text"].filter(batch["label"].to_numpy() == label), 4 << 20
            ):
                bucket, term_freq = map(
                    np.concatenate,
                    zip(*map(_count_buckets_per_text, iter_text_blocks(texts))),
                )
                bucket, inverse, doc_freq = np.unique(
                    bucket, return_inverse=True, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket,
                        "label": np.full(len(bucket), label, np.int8),
                        "held": doc_freq,
                        "uses": np.bincount(inverse, term_freq).astype(np.int64),
                    }
                )


def _count_buckets_per_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct buckets and their term frequencies."""
    words = Words(texts, ALPHANUMERIC)
    word_idx, bucket = _hash_terms(words)
    packed_keys, term_freq = np.unique(
        words.owners[word_idx] << _BUCKET_BITS | bucket, return_counts=True
    )
    bucket = np.append(
        packed_keys % (1 << _BUCKET_BITS), np.full(len(texts), _ALL_WORDS_BUCKET)
    )
    return bucket.astype(np.int32), np.append(term_freq, words.counts).astype(np.int32)


def _select_frequent_terms(sample: DataFrame) -> tuple[TermVocabulary, np.ndarray]:
    """Return the candidate vocabulary and a mask of the terms overrepresented in toxic texts.

    The mask requires G-tests on both document frequency and term frequency. Either alone is biased:
    the first by long texts, which contain most terms, and the second by texts that repeat a word.
    """
    bucket, label, doc_freq, term_freq = map(col, ("bucket", "label", "held", "uses"))
    toxic_doc_freq = col("toxic_held")
    toxic_term_freq = col("toxic_uses")
    counts = materialize(
        sample.select(col("text").alias("text"), "label")
        .mapInArrow(_count_terms, "bucket int, label byte, held long, uses long")
        .groupBy(bucket)
        .agg(
            F.sum(doc_freq).alias("held"),
            F.sum(term_freq).alias("uses"),
            F.sum(doc_freq * label).alias("toxic_held"),
            F.sum(term_freq * label).alias("toxic_uses"),
        )
        .filter(toxic_doc_freq > 1)
    )
    total = counts.filter(bucket == _ALL_WORDS_BUCKET).first()
    if total is None or not 0 < total.toxic_uses < total.uses:
        return TermVocabulary(
            np.empty(0, np.int64), np.empty(0), np.empty(0, bool)
        ), np.empty(0, bool)
    presence_g_stat = _g_statistic(
        toxic_doc_freq, doc_freq, total.toxic_held, total.held
    )
    rate_g_stat = _g_statistic(toxic_term_freq, term_freq, total.toxic_uses, total.uses)
    is_toxic_term = (
        (try_divide(toxic_term_freq, term_freq) > total.toxic_uses / total.uses)
        & (presence_g_stat >= _MIN_PRESENCE_EVIDENCE)
        & (rate_g_stat >= _MIN_RATE_EVIDENCE)
    )
    table = (
        counts.filter(
            (bucket != _ALL_WORDS_BUCKET)
            & (is_toxic_term | (doc_freq >= _MIN_DOC_FREQUENCY))
        )
        .select(
            bucket.cast("long"),
            toxic_term_freq,
            term_freq - toxic_term_freq,
            is_toxic_term,
        )
        .toArrow()
        .sort_by("bucket")
    )
    buckets, toxic_counts, non_toxic_counts, toxic_mask = (
        column.to_numpy() for column in table
    )
    toxic_rates = toxic_counts / total.toxic_uses
    rates = non_toxic_counts / (total.uses - total.toxic_uses)
    return (
        TermVocabulary(
            buckets, rates, toxic_mask & (toxic_rates >= _MARKER_RATIO * rates)
        ),
        toxic_mask,
    )


def _g_statistic(
    positives: Column, count: Column, total_positives: int, total_count: int
) -> Column:
    """Return the G-statistic comparing the positive rate of ``count`` labels with the rest."""
    return 2 * (
        _log_likelihood(positives, count)
        + _log_likelihood(total_positives - positives, total_count - count)
        - _log_likelihood(lit(total_positives), lit(total_count))
    )


def _log_likelihood(positives: Column, count: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``count`` labels at their observed positive rate."""
    return sum(
        when(n > 0, n * F.log(n / count)).otherwise(0.0)
        for n in (positives, count - positives)
    )


def _sparse_rows_to_arrow(rows: SparseRows) -> pa.Array:
    order = np.argsort(rows.row, kind="stable")
    fields = [
        rows.feature[order].astype(np.int32),
        rows.value[order].astype(np.float32),
    ]
    lengths = np.bincount(rows.row, minlength=rows.count)
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["feature", "value"]), lengths
    )


def _sparse_rows_from_arrow(vectors: pa.Array) -> SparseRows:
    feature, value = (field.to_numpy() for field in vectors.flatten().flatten())
    row = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    return SparseRows(
        len(vectors), row, feature.astype(np.int64), value.astype(np.float64)
    )
