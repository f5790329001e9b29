"""Bayesian language identification that combines text content with source metadata.

    posterior(language) ~ P(text | language) * P(declared language | language) * P(language | host)

The first factor is a character n-gram model. The last is a prior estimated from the host's other texts in the corpus,
with hierarchical smoothing from host to domain to top-level domain (TLD) to the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import TokenizedTexts, character_ngrams, to_list_array
from feedwarden.llm.samples import SampleConfig, sampled_texts
from feedwarden.llm.tasks import (
    WorkerCachedObject,
    map_texts,
    iter_text_slices,
    unpack_with_results,
)
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import StagingArea, stage

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleConfig(rows=10_000, text_bytes=24 * 1024 * 1024)
NGRAM_LENGTHS = (1, 2, 3)
BUCKET_BITS = 16

# Probability mass reserved for n-grams not seen in training and for words from other languages, respectively.
NGRAM_SMOOTHING = 0.01
FOREIGN_WORD_RATE = 0.05

# The dominant language of sites under each country-code TLD.
TLD_LANGUAGES = {
    **dict.fromkeys(("at", "de", "li"), "de"),
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx", "pe"), "es"),
    **dict.fromkeys(("fr", "mc", "sn"), "fr"),
    **dict.fromkeys(("br", "pt"), "pt"),
    **{
        "cn": "zh",
        "it": "it",
        "jp": "ja",
        "kr": "ko",
        "nl": "nl",
        "pl": "pl",
        "ru": "ru",
        "se": "sv",
    },
}

# Matches comments, script/style/nav/footer elements, other tags, and HTML entities.
HTML_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z_-]+)"""
HOST_PATTERN = r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class FusionConfig:
    """Weights for combining the language signals.

    `declared_reliability` is the probability that a declared language is correct. A country-code TLD multiplies the
    odds of its language by `suffix_odds`. `smoothing` is the pseudo-count, in texts, given to each level's parent.
    """

    declared_reliability: float = 0.9
    suffix_odds: float = 10.0
    smoothing: float = 10.0
    min_confidence: float = 0.8
    suffix_languages: Mapping[str, str] = field(default_factory=TLD_LANGUAGES.copy)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets per language. The last language, `UNDETERMINED`, is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihood under each language, normalized to sum to 1."""
        tokenized = TokenizedTexts.of(texts)
        word_scores = np.zeros((len(self.languages), len(tokenized.vocabulary)))
        for word_ids, buckets in _letter_ngrams(tokenized.vocabulary):
            for language_scores, log_probs in zip(word_scores, self.log_probabilities):
                language_scores += np.bincount(
                    word_ids, log_probs[buckets], len(language_scores)
                )
        # Each n-gram length covers the same letters, so average over the lengths to avoid double counting.
        word_scores = _softmax(word_scores / len(NGRAM_LENGTHS))
        word_scores = np.log(
            (1 - FOREIGN_WORD_RATE) * word_scores
            + FOREIGN_WORD_RATE / len(self.languages)
        )
        return _softmax(
            np.array(
                [
                    tokenized.sum_by_text(language_scores)
                    for language_scores in word_scores
                ]
            )
        ).T


def fit_language_model(
    docs: DataFrame, labels: DataFrame, sample_config: SampleConfig = TRAINING_SAMPLE
) -> LanguageModel:
    """Fit an n-gram model on a bounded sample of labeled documents. `labels` has columns `(doc_id, language)`."""

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["label"], language))
                )
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(language, len(buckets)),
                        "bucket": buckets,
                        "n": counts[buckets],
                    }
                )

    with sampled_texts(docs, sample_config, labels) as sampled:
        sampled = sampled.withColumn("label", F.col("label").cast("string")).filter(
            F.col("label") != UNDETERMINED
        )
        partial_counts = sampled.mapInArrow(
            count_ngrams_by_language, "label string, bucket long, n double"
        )
        totals = (
            partial_counts.groupBy("label", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
    languages, language_ids = np.unique(totals["label"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages) + 1, 1 << BUCKET_BITS))
    counts[language_ids, totals["bucket"].to_numpy()], counts[-1] = (
        totals["n"].to_numpy(),
        1,
    )
    probs = (1 - NGRAM_SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + NGRAM_SMOOTHING / counts.shape[1]
    return LanguageModel((*languages, UNDETERMINED), np.log(probs))


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Add `text`, `host` and `declared` language columns extracted from `url` and `html`. Missing values are null."""
    return pages.withColumns(
        {
            "text": F.regexp_replace("html", HTML_BOILERPLATE_PATTERN, " "),
            "host": F.nullif(
                F.regexp_extract(F.trim("url"), HOST_PATTERN, 1), F.lit("")
            ),
            "declared": F.nullif(
                F.regexp_extract("html", HTML_LANG_PATTERN, 1), F.lit("")
            ),
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    fusion: FusionConfig = FusionConfig(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Add the most likely `language` of each full `text`, its posterior probability as `confidence`, and a `kept` flag.

    `host` and `declared` are optional column names; nulls and unknown languages in them are ignored. `kept` is true if
    the text contains a letter and matches one of the model's languages with at least `min_confidence`. A null or empty
    text is therefore classified from its metadata alone and is not kept. Ties are broken alphabetically. Duplicate rows
    are counted separately, and existing columns with the same names as the outputs are overwritten.

    The texts are scanned twice, for the priors and for the predictions, instead of being persisted. If the host priors
    are too large to broadcast, `id_column` is used to spread the rows of skewed hosts across join tasks.
    """
    cached_model = WorkerCachedObject(docs.sparkSession, model)
    num_languages = len(model.languages)

    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        return to_list_array(
            cached_model.value.likelihoods(texts).ravel(),
            np.arange(len(texts) + 1) * num_languages,
        )

    signals = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.lower(_text_or_null(host)), F.lit("")).alias("host"),
        F.regexp_extract(F.lower(_text_or_null(declared)), "[a-z]+", 0).alias(
            "declared"
        ),
        F.coalesce(_text_or_null("text").rlike(r"\p{L}"), F.lit(False)).alias(
            "has_letters"
        ),
        F.col(id_column).alias("id"),
        map_texts(compute_likelihoods, "text", "array<double>").alias("own"),
    )
    priors = _compute_host_priors(signals, model.languages, fusion)
    signals = join_lookup(
        signals, priors, ["host"], identity=["id"], row_bytes=256 + 8 * num_languages
    )

    language_codes = F.lit(list(model.languages))
    declared_odds = (
        fusion.declared_reliability
        * max(num_languages - 1, 1)
        / (1 - fusion.declared_reliability)
    )
    # Leave-one-out prior: subtract the text's own contribution from its host's counts.
    weights = F.zip_with(
        "own",
        "votes",
        lambda likelihood, count: likelihood
        * F.greatest(count - likelihood, F.lit(1e-12)),
    )
    weights = _boost_language_weight(
        weights, language_codes, F.col("declared"), declared_odds
    )
    scored = signals.select("row", "has_letters", weights.alias("weights"))
    language = F.element_at(
        language_codes, F.array_position("weights", F.array_max("weights")).cast("int")
    )
    confidence = F.array_max("weights") / _total(F.col("weights"))
    passes_filter = (
        F.col("has_letters")
        & (language != UNDETERMINED)
        & (confidence >= fusion.min_confidence)
    )
    return unpack_with_results(
        scored, {"language": language, "confidence": confidence, "kept": passes_filter}
    )


def _compute_host_priors(
    signals: DataFrame, languages: tuple[str, ...], fusion: FusionConfig
) -> DataFrame:
    """Return `(host, votes)`: each host's soft language counts plus pseudo-counts from its parent levels."""
    num_languages = len(languages)
    row_bytes = 256 + 8 * len(languages)

    def sum_elementwise(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(num_languages))).alias(
            "counts"
        )

    def smooth_counts(
        df: DataFrame, key: str, boosted_language: Column = F.lit(None)
    ) -> DataFrame:
        """Smooth a node towards its parent, excluding its own counts so each text is counted at only one level."""
        other_counts = F.zip_with(
            "votes",
            "counts",
            lambda parent, child: F.greatest(parent - child, F.lit(1e-12)),
        )
        df = df.withColumn(
            "others",
            _boost_language_weight(
                other_counts,
                F.lit(list(languages)),
                boosted_language,
                fusion.suffix_odds,
            ),
        )
        df = df.withColumn("scale", fusion.smoothing / _total(F.col("others")))
        return df.select(
            key,
            F.zip_with(
                "counts", "others", lambda count, prior: count + prior * F.col("scale")
            ),
        )

    with StagingArea(signals.sparkSession, "language") as staging:
        hosts = signals.groupBy("host").agg(sum_elementwise("own"))
        hosts = staging.stage(
            hosts.withColumn("domain", F.regexp_extract("host", DOMAIN_PATTERN, 1))
        )
        domains = hosts.groupBy("domain").agg(sum_elementwise("counts"))
        domains = domains.withColumn("suffix", F.substring_index("domain", ".", -1))
        corpus_counts = [
            (count or 0.0) + 1
            for count in hosts.select(sum_elementwise("counts")).first()[0]
        ]
        tlds = (
            domains.groupBy("suffix")
            .agg(sum_elementwise("counts"))
            .withColumn("votes", F.lit(corpus_counts))
        )
        language_by_tld = F.create_map(
            *(F.lit(name) for pair in fusion.suffix_languages.items() for name in pair)
        )
        priors = smooth_counts(
            tlds,
            "suffix",
            F.try_element_at(
                language_by_tld.cast("map<string,string>"), F.col("suffix")
            ),
        )
        for nodes, key, parent_key in (
            (domains, "domain", "suffix"),
            (hosts, "host", "domain"),
        ):
            parent_priors = staging.stage(priors.toDF(parent_key, "votes"))
            priors = smooth_counts(
                join_lookup(
                    nodes,
                    parent_priors,
                    [parent_key],
                    identity=[key],
                    row_bytes=row_bytes,
                ),
                key,
            )
        return stage(priors.toDF("host", "votes"), "host-priors")


def _boost_language_weight(
    weights: Column, languages: Column, boosted_language: Column, odds: float
) -> Column:
    return F.zip_with(
        weights,
        languages,
        lambda weight, language: weight
        * F.when(language == boosted_language, odds).otherwise(1),
    )


def _total(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def _text_or_null(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(None)).cast("string")


def _letter_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(word_ids, buckets)` for each word's character n-grams, after lowercasing and removing non-letters."""
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", ""
    )
    nonempty_word_ids = np.flatnonzero(pc.binary_length(letters).to_numpy())
    for indices, buckets in character_ngrams(
        letters.take(nonempty_word_ids), NGRAM_LENGTHS, BUCKET_BITS
    ):
        yield nonempty_word_ids[indices], buckets


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(1 << BUCKET_BITS)
    for _, text_slice in iter_text_slices(texts):
        tokenized = TokenizedTexts.of(text_slice)
        word_counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
        for word_ids, buckets in _letter_ngrams(tokenized.vocabulary):
            counts += np.bincount(buckets, word_counts[word_ids], len(counts))
    return counts


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(axis=0))
    return weights / weights.sum(axis=0)
