"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled non-toxic examples.

Unlabelled text is a mixture in which the fraction ``prior`` is toxic. The loss on non-toxic text can therefore be
estimated as the loss on unlabelled text minus ``prior`` times the loss on toxic text. Overfitting drives this
estimate below zero, so it is clamped at zero: the non-negative risk estimator of Kiryo et al. (2017).

The unlabelled texts are hash-partitioned into shards. Each shard trains a linear classifier in NumPy against the
confirmed toxic examples, and the final model averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.kernels.arrays import (
    count_pairs,
    splitmix64,
    counts_to_offsets,
    parent_indices,
)
from wattlake.llm.kernels.words import WordSpans, split_batches_by_size, split_terms
from wattlake.scaling.scratch import materialize_with_metrics, scratch_scope

# A feature is a word or a short byte prefix (shared by inflected forms), hashed into one of these buckets.
_HASH_BUCKETS = 1 << 22
_PADDING_FEATURE = _HASH_BUCKETS - 1
_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for a feature to count as more common in toxic text; about 1 in 30,000 pass by chance.
_MIN_EVIDENCE = 8.0
# Minimum toxic to non-toxic frequency ratio. In large samples even slight differences in common words are significant.
_MIN_LIFT = 2.0
_STEPS = 300
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight for each of the sorted feature hashes in ``cues``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the toxicity of a whole text from 0 to 1. Null and empty texts score like any text with no features."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectoriser = _FeatureVectoriser(self.cues)
            for texts in batches:
                yield pa.array(
                    _sigmoid(
                        _FeatureMatrix(vectoriser.features(texts)).times(self.weights)
                        + self.bias
                    )
                )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    *,
    shard_rows: int = 25_000,
) -> ToxicityModel:
    """Fit a model on ``docs``, given the toxic fraction ``prior`` and known toxic ``doc_id`` values in ``confirmed``.

    Every row of ``docs``, including duplicates, is used as unlabelled text; its id only assigns it to a shard of about
    ``shard_rows`` rows. The positives are a deterministic random sample of at most ``max_confirmed`` confirmed
    documents, deduplicated by text. That sample is broadcast as sparse feature vectors. Every feature that meets the
    log-likelihood ratio and lift thresholds is selected; the number of hash buckets bounds the feature count.

    If there is nothing to learn from, the model has no features and scores every text as the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    unlabelled = docs.select("doc_id", "text")
    n_unlabelled = unlabelled.count()
    matched_ids = (
        confirmed.select("doc_id").distinct().join(unlabelled, "doc_id", "left_semi")
    )
    sampled_ids = F.broadcast(
        matched_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_confirmed)
    )
    with scratch_scope():
        toxic = (
            unlabelled.join(sampled_ids, "doc_id", "left_semi")
            .select("text")
            .distinct()
        )
        toxic, metrics = materialize_with_metrics(toxic, texts=F.count("*"))
        feature_ids = _select_features(
            toxic, metrics["texts"], unlabelled, n_unlabelled, prior
        )
        if not len(feature_ids):
            return ToxicityModel(
                feature_ids, np.zeros(0), math.log(prior / (1 - prior))
            )
        toxic_features = toxic.select(_extract_features(feature_ids)).toArrow()
    weights = _train_in_shards(
        toxic_features,
        unlabelled,
        feature_ids,
        prior,
        math.ceil(n_unlabelled / shard_rows),
    )
    return ToxicityModel(feature_ids, weights[:-1], float(weights[-1]))


def compute_risk_gradients(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the non-negative risk with respect to each example's margin, under the sigmoid loss.

    While the estimated loss on non-toxic text is negative, the gradients only push that estimate back towards zero.
    """
    toxic, unlabelled = _sigmoid(toxic), _sigmoid(unlabelled)
    toxic_grad, unlabelled_grad = (
        scores * (1 - scores) / len(scores) for scores in (toxic, unlabelled)
    )
    if unlabelled.mean() - prior * toxic.mean() < 0:
        return prior * toxic_grad, -unlabelled_grad
    return -2 * prior * toxic_grad, unlabelled_grad


def _select_features(
    toxic: DataFrame,
    n_toxic: int,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
) -> np.ndarray:
    """Return the sorted ids of features with a large, statistically significant lift in toxic over non-toxic texts."""
    if not n_toxic or not n_unlabelled:
        return np.zeros(0, dtype=np.int64)
    frequencies = _compute_document_frequencies(toxic, n_toxic, "high").join(
        _compute_document_frequencies(unlabelled, n_unlabelled, "usual"), "cue", "left"
    )
    p_toxic = F.col("high")
    p_unlabelled = F.coalesce("usual", F.lit(0.5 / (n_unlabelled + 1)))
    log_likelihood_ratio = n_toxic * (
        p_toxic * F.log(p_toxic / p_unlabelled)
        + (1 - p_toxic) * F.log((1 - p_toxic) / (1 - p_unlabelled))
    )
    p_non_toxic = (p_unlabelled - prior * p_toxic) / (1 - prior)
    selected = frequencies.filter(
        (p_toxic >= _MIN_LIFT * p_non_toxic) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy())


def _compute_document_frequencies(
    texts: DataFrame, n_texts: int, output_col: str
) -> DataFrame:
    """Return the fraction of texts that contain each feature, smoothed to stay below 1."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_HASH_BUCKETS, dtype=np.int64)
        for batch in split_batches_by_size(batches):
            words = split_terms(batch["text"])
            word_ids, word_features = _hash_word_features(words)
            text_idx, text_word_ids, _ = count_pairs(
                parent_indices(words.counts), word_ids
            )
            _, feature_ids, _ = count_pairs(
                text_idx[:, None], word_features.take(text_word_ids, axis=0)
            )
            np.add.at(counts, feature_ids, 1)
        observed_ids = np.flatnonzero(counts[:_PADDING_FEATURE])
        yield pa.record_batch({"cue": observed_ids, "texts": counts[observed_ids]})

    partition_counts = texts.select("text").mapInArrow(
        count_texts, "cue long, texts long"
    )
    return partition_counts.groupBy("cue").agg(
        (F.sum("texts") / (n_texts + 1)).alias(output_col)
    )


def _hash_word_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's dictionary index and the feature ids per distinct word, padded with ``_PADDING_FEATURE``."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    occurrence_idx = np.zeros(len(encoded.dictionary), dtype=np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx]
    hashes = np.column_stack(
        [
            encoded.dictionary.to_numpy(),
            *(splitmix64(words.read(starts, size)) for size in _STEM_BYTES),
        ]
    )
    return word_ids, np.where(
        lengths[:, None] >= (0, *_STEM_BYTES),
        (hashes % _PADDING_FEATURE).view(np.int64),
        _PADDING_FEATURE,
    )


class _FeatureVectoriser:
    """Converts texts to sparse vectors over a fixed set of features."""

    def __init__(self, feature_ids: np.ndarray):
        self.columns = np.full(_HASH_BUCKETS, -1, dtype=np.int32)
        self.columns[feature_ids] = np.arange(len(feature_ids))

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's (column, value) pairs. Values grow with relative term frequency and are capped at 1."""
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([self._read(batch["text"]) for batch in batches])

    def _read(self, texts: pa.Array) -> pa.ListArray:
        words = split_terms(texts)
        word_ids, word_features = _hash_word_features(words)
        columns = self.columns[word_features]
        matched_words = np.flatnonzero((columns >= 0).any(axis=1)[word_ids])
        match_idx, feature_idx = np.nonzero(columns[word_ids[matched_words]] >= 0)
        text_idx, column_idx, counts = count_pairs(
            parent_indices(words.counts)[matched_words[match_idx]],
            columns[word_ids[matched_words[match_idx]], feature_idx],
        )
        values = np.minimum(1, (100 * counts / words.counts[text_idx]) ** 0.5)
        entries = pc.make_struct(
            column_idx.astype(np.int32),
            values.astype(np.float32),
            field_names=["column", "value"],
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_idx, minlength=len(texts))), entries
        )


class _FeatureMatrix:
    """A sparse matrix in coordinate (COO) format with one feature vector per row."""

    def __init__(self, features: pa.ListArray):
        self.size = len(features)
        self.rows = parent_indices(features.value_lengths().to_numpy())
        self.columns, self.values = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)

    def gradient(self, margin_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient with respect to the weights and bias (last), given the gradient for each row's margin."""
        return np.append(
            np.bincount(self.columns, self.values * margin_grad[self.rows], n_features),
            margin_grad.sum(),
        )


def _extract_features(feature_ids: np.ndarray) -> Column:
    @F.arrow_udf("array<struct<column int, value float>>")
    def vectorise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_FeatureVectoriser(feature_ids).features, batches)

    return vectorise("text").alias("features")


def _train_in_shards(
    toxic: pa.Table,
    unlabelled: DataFrame,
    feature_ids: np.ndarray,
    prior: float,
    n_shards: int,
) -> np.ndarray:
    """Train one classifier per shard and return the averaged weights, with the bias last."""
    toxic_broadcast = unlabelled.sparkSession.sparkContext.broadcast(toxic)

    def train_shard(shard: pa.Table) -> pa.Table:
        toxic_matrix, unlabelled_matrix = (
            _FeatureMatrix(table["features"].combine_chunks())
            for table in (toxic_broadcast.value, shard)
        )
        weights = _minimise_risk(
            toxic_matrix, unlabelled_matrix, len(feature_ids), prior
        )
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    examples = unlabelled.select(
        _extract_features(feature_ids),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard"),
    )
    shard_weights = examples.groupBy("shard").applyInArrow(
        train_shard, "place long, weight double"
    )
    return (
        shard_weights.groupBy("place")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )


def _minimise_risk(
    toxic: _FeatureMatrix, unlabelled: _FeatureMatrix, n_features: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative risk with full-batch Adam, decaying the learning rate linearly to zero."""
    weights = np.append(np.zeros(n_features), math.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        margins = (
            examples.times(weights) + weights[-1] for examples in (toxic, unlabelled)
        )
        toxic_grad, unlabelled_grad = compute_risk_gradients(*margins, prior)
        gradient = toxic.gradient(toxic_grad, n_features) + unlabelled.gradient(
            unlabelled_grad, n_features
        )
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
