"""Quality scoring with logistic regression over hashed word n-grams.

The weights are learned by FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose
L1 regularization leaves most of them at exactly zero. Scoring a text takes one sparse dot product.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    hash_strings,
    get_bytes_and_offsets,
    mix64,
    to_buckets,
)
from feedwarden.llm.samples import SampleConfig, sampled_texts
from feedwarden.llm.sparse import SparseRows, collect_features, sigmoid
from feedwarden.llm.tasks import WorkerCachedObject, map_texts

BUCKET_BITS = 20
BIAS_INDEX = 1 << BUCKET_BITS

# Added to each text's word count during normalization, so n-grams in very short texts are not overweighted.
SMOOTHING_WORDS = 10


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. Runs full epochs until `updates` examples are seen, up to `max_passes` epochs."""

    sample: SampleConfig = SampleConfig(rows=6_000, text_bytes=16 * 1024 * 1024)
    longest_ngram: int = 2
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01
    updates: int = 15_000
    max_passes: int = 30


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model. `weights` holds one weight per hash bucket, followed by the bias."""

    weights: np.ndarray
    longest_ngram: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            extract_ngram_features(texts, self.longest_ngram).dot(self.weights)
            + float(self.weights[BIAS_INDEX])
        )


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with the probability that the full `text` is high quality, without a shuffle.

    Rows are scored independently, including duplicates. Null or empty text has no n-grams, so only the bias applies.
    """
    cached_model = WorkerCachedObject(docs.sparkSession, model)
    return docs.withColumn(
        output,
        map_texts(
            lambda texts: pa.array(cached_model.value.scores(texts)), "text", "double"
        ),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the model on a bounded sample of labelled documents. `labels` holds `(doc_id, 0 or 1)` rows.

    If no documents are labelled, the model always predicts 0.5.
    """
    with sampled_texts(docs, config.sample, labels) as sample:
        features, targets = collect_features(
            sample, lambda texts: extract_ngram_features(texts, config.longest_ngram)
        )
    weights = train_ftrl(features, targets == 1, config)
    return QualityModel(weights.astype(np.float32), config.longest_ngram)


def extract_ngram_features(texts: pa.Array, max_length: int) -> SparseRows:
    """Return the square root of the relative frequency of each hashed word n-gram and word-shape n-gram per text.

    Shape features let the model generalize capitalization, symbols and consecutive repeats to unseen words.
    """
    words = TokenizedTexts.of(texts)
    repeats_previous = np.zeros(len(words.codes), np.uint64)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        words.text_of[1:] == words.text_of[:-1]
    )
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    shape_hashes = (
        mix64(hash_strings(_get_word_shapes(words.vocabulary)))[words.codes]
        + repeats_previous
    )
    rows, columns = [], []
    for unigram_hashes in (word_hashes, shape_hashes):
        hashes = unigram_hashes
        for length in range(1, max_length + 1):
            valid_starts = np.flatnonzero(
                words.text_of[: len(hashes)] == words.text_of[length - 1 :]
            )
            rows.append(words.text_of[valid_starts])
            columns.append(to_buckets(hashes[valid_starts], BUCKET_BITS))
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + unigram_hashes[length:]
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )
    return counts.with_values(
        np.sqrt(counts.values / (words.counts + SMOOTHING_WORDS)[counts.rows])
    )


def _get_word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Collapse each word's runs of uppercase letters to `A`, digits to `0`, and lowercase or non-ASCII to `a`."""
    char_classes = np.where(np.arange(256) < 128, np.arange(256), ord("a")).astype(
        np.uint8
    )
    for charset in (string.ascii_uppercase, string.digits, string.ascii_lowercase):
        char_classes[list(charset.encode())] = ord(charset[0])
    data, offsets = get_bytes_and_offsets(vocabulary)
    shape = char_classes[data]
    keep_mask = np.ones(len(shape) + 1, bool)
    keep_mask[1:-1] = (shape[1:] != shape[:-1]) | ~np.isin(shape[1:], list(b"A0a"))
    keep_mask[offsets] = True
    return to_binary_array(
        shape[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
    )


def train_ftrl(
    features: SparseRows, targets: np.ndarray, config: QualityTrainingConfig
) -> np.ndarray:
    """Train with FTRL-Proximal, using one online update per example per epoch and per-coordinate learning rates."""
    linear_accum = np.zeros(BIAS_INDEX + 1)
    grad_sq_accum = np.zeros(BIAS_INDEX + 1)

    def compute_weights(linear: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -config.l1, config.l1) - linear
        return soft_thresholded / (
            (config.beta + np.sqrt(grad_sq)) / config.alpha + config.l2
        )

    rng = np.random.default_rng(config.sample.seed)
    for _ in range(
        min(config.max_passes, math.ceil(config.updates / max(len(targets), 1)))
    ):
        for row in rng.permutation(len(targets)):
            entries = slice(features.bounds[row], features.bounds[row + 1])
            columns = np.append(features.columns[entries], BIAS_INDEX)
            values = np.append(features.values[entries], 1.0)
            linear, grad_sq = linear_accum[columns], grad_sq_accum[columns]
            weights = compute_weights(linear, grad_sq)
            gradient = (sigmoid((weights * values).sum()) - targets[row]) * values
            new_grad_sq = grad_sq + gradient**2
            linear_accum[columns] = (
                linear
                + gradient
                - (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / config.alpha * weights
            )
            grad_sq_accum[columns] = new_grad_sq
    return compute_weights(linear_accum, grad_sq_accum)
