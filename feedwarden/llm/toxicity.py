"""Toxicity scoring with jointly trained averaged subword embeddings and a linear softmax classifier.

A word's vector is the sum of the embeddings of its hashed character n-grams and of the word itself, so an unseen
misspelling still shares most of its features with the known word. A text's vector is the mean over its words. The
model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    TokenizedTexts,
    character_ngrams,
    hash_strings,
    ranges,
    to_buckets,
)
from feedwarden.llm.samples import SampleConfig, sampled_texts
from feedwarden.llm.sparse import SparseRows, collect_features, sigmoid
from feedwarden.llm.tasks import WorkerCachedObject, map_texts, iter_text_slices

SUBWORD_LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS

# Normalize counts per 50 words so that the few toxic words in a text give feature values large enough to train well.
MEAN_SCALE = 50


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings for the toxicity model.

    Only subwords that are predictive of the label get an embedding: at most `max_subwords`, each with a
    likelihood-ratio statistic of at least `min_evidence`. All others map to the zero vector.
    """

    sample: SampleConfig = SampleConfig(rows=12_000, text_bytes=40 * 1024 * 1024)
    dimensions: int = 8
    max_subwords: int = 30_000
    min_evidence: float = 6.0
    steps: int = 150
    learning_rate: float = 0.1
    weight_decay: float = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights: one `embeddings` row per bucket, and `output` and `bias` for the non-toxic and toxic logits."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.softmax(subword_bags(texts, self.buckets))

    def softmax(self, features: SparseRows) -> np.ndarray:
        """Return the toxic class probability. Both layers are linear, so embeddings are projected before averaging."""
        weights_by_class = (self.embeddings @ self.output).T
        non_toxic_logits, toxic_logits = (
            features.dot(weights) + bias
            for weights, bias in zip(weights_by_class, self.bias)
        )
        return sigmoid(toxic_logits - non_toxic_logits)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add the probability that each full `text` is toxic, without a shuffle. An existing `output` column is replaced.

    Every row is scored independently, including duplicates. A null or empty text maps to the zero vector, so its score
    depends only on the bias.
    """
    broadcast_model = WorkerCachedObject(docs.sparkSession, model)
    return docs.withColumn(
        output,
        map_texts(
            lambda texts: pa.array(broadcast_model.value.scores(texts)),
            "text",
            "double",
        ),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the labelled documents. `labels` holds `(doc_id, 0 or 1)` rows.

    If no documents are labelled, the model classifies everything as non-toxic.
    """
    with sampled_texts(docs, config.sample, labels) as sample:
        sample = sample.withColumn(
            "label", (F.col("label").cast("int") == 1).cast("int")
        )
        buckets, log_ratios = _select_informative_subwords(
            _count_document_frequencies(sample), config
        )
        features, targets = collect_features(
            sample, partial(subword_bags, buckets=buckets)
        )
    return _train(features, targets, buckets, log_ratios, config)


def subword_bags(texts: pa.Array, buckets: np.ndarray) -> SparseRows:
    """Return each text's subword counts for the given hash buckets, normalized per `MEAN_SCALE` words."""
    words = TokenizedTexts.of(texts)
    bucket_to_column = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    term_ids, bucket_ids = _hash_subwords(words.vocabulary)
    selected = np.flatnonzero(bucket_to_column[bucket_ids] >= 0)
    selected = selected[np.argsort(term_ids[selected], kind="stable")]
    subwords_per_term = np.bincount(term_ids[selected], minlength=len(words.vocabulary))
    starts = (np.cumsum(subwords_per_term) - subwords_per_term)[words.codes]
    lengths = subwords_per_term[words.codes]
    columns = bucket_to_column[bucket_ids[selected]][ranges(starts, lengths)]
    counts = SparseRows.counting(np.repeat(words.text_of, lengths), columns, len(texts))
    return counts.with_values(counts.values * MEAN_SCALE / words.counts[counts.rows])


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `(vocabulary index, bucket)` for every subword, ignoring case and punctuation around the word."""
    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    whole_words = np.arange(len(normalized)), to_buckets(
        hash_strings(normalized), BUCKET_BITS
    )
    term_ids, buckets = zip(
        whole_words, *character_ngrams(normalized, SUBWORD_LENGTHS, BUCKET_BITS)
    )
    return np.concatenate(term_ids, dtype=np.int32), np.concatenate(
        buckets, dtype=np.int32
    )


def _count_document_frequencies(sample: DataFrame) -> np.ndarray:
    """Return each bucket's document frequency in the non-toxic and toxic classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_BUCKETS, np.int64)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], 256 * 1024):
                features = subword_bags(texts, np.arange(NUM_BUCKETS))
                np.add.at(
                    counts,
                    batch["label"][row_slice].to_numpy()[features.rows] * NUM_BUCKETS
                    + features.columns,
                    1,
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        sample.mapInArrow(count_partition, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(2 * NUM_BUCKETS)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies.reshape(2, NUM_BUCKETS)


def _select_informative_subwords(
    frequencies: np.ndarray, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by likelihood-ratio (G-test) statistic, and their toxic to non-toxic log-count ratios."""
    seen_buckets = np.flatnonzero(frequencies.any(axis=0))
    observed = frequencies[:, seen_buckets]
    class_proportions = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    g_scores = 2 * (
        observed
        * np.log(np.maximum(observed, 1) / (class_proportions * observed.sum(axis=0)))
    ).sum(axis=0)
    selected = np.argsort(-g_scores, kind="stable")[: config.max_subwords]
    selected = selected[g_scores[selected] >= config.min_evidence]
    log_non_toxic, log_toxic = np.log1p(observed[:, selected] / class_proportions)
    return seen_buckets[selected], log_toxic - log_non_toxic


def _train(
    features: SparseRows,
    targets: np.ndarray,
    buckets: np.ndarray,
    log_ratios: np.ndarray,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Minimize class-balanced cross-entropy with Adam. Subwords common to both classes get the most weight decay."""
    rng = np.random.default_rng(config.sample.seed)
    output_weights = rng.normal(
        scale=config.dimensions**-0.5, size=(config.dimensions, 2)
    )
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), config.dimensions)),
        output_weights,
        np.array([1.0, -1.0]),
    )
    parameters = (model.embeddings, model.output, model.bias)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    sample_weights = 0.5 / np.bincount(targets, minlength=2)[targets]
    embedding_decay = (
        config.weight_decay / np.maximum(np.abs(log_ratios), 0.05)[:, None] ** 2
    )
    rows = features.rows
    class_signs = np.array([-1.0, 1.0])
    for step in range(1, config.steps + 1):
        errors = (model.softmax(features) - targets) * sample_weights
        subword_gradients = (
            np.bincount(features.columns, features.values * errors[rows], len(buckets))[
                :, None
            ]
            * class_signs
        )
        gradients = (
            subword_gradients @ model.output.T + embedding_decay * model.embeddings,
            model.embeddings.T @ subword_gradients + config.weight_decay * model.output,
            errors.sum() * class_signs,
        )
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        for parameter, (exp_avg, exp_avg_sq), gradient in zip(
            parameters, moments, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            parameter -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model
