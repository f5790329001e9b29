"""Repetition-based text quality filters, computed with rolling hashes of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    sum_segments,
    mix64,
)
from feedwarden.llm.tasks import map_texts

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
TOP_NGRAM_LENGTHS = range(2, 5)
COVERAGE_NGRAM_LENGTHS = range(5, 11)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum allowed fractions, from Rae et al., "Scaling Language Models" (2021), table A1.
SHARE_LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}


@dataclass(frozen=True)
class RepetitionRules:
    min_words: int = 10
    max_repeat_words_percent: int = 20
    share_limits: Mapping[str, float] = field(default_factory=SHARE_LIMITS.copy)


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and rule results for each full `text`, without a shuffle.

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier line) and `n_repeat_words` (words in repeated five-word windows, including the first occurrence).
    - `dup_line_share` as a fraction of lines, and as fractions of `word_chars`: `dup_line_char_share`,
      `top_<n>gram_share` (the repeated n-gram covering the most characters) and `dup_<n>gram_share` (characters
      covered by any repeated n-gram).
    - `base_failed` (too few words or too many repeated words), `failed_rules` (fractions over their limit) and `kept`.

    Existing columns with these names are replaced. Null or empty text has all-zero metrics and fails the minimum word
    count. Rows are evaluated independently, including duplicates.
    """
    fields = [
        *(f"{name}: long" for name in COUNT_COLUMNS),
        *(f"{name}: double" for name in SHARE_LIMITS),
    ]
    metrics = map_texts(measure_repetition, "text", f"struct<{', '.join(fields)}>")
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > rules.max_repeat_words_percent * F.col("n_words")
    over_limit = [
        F.when(F.col(name) > limit, name) for name, limit in rules.share_limits.items()
    ]
    return (
        docs.withColumns(
            {name: metrics[name] for name in (*COUNT_COLUMNS, *SHARE_LIMITS)}
        )
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*over_limit).cast("array<string>"))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def measure_repetition(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    vocab_bytes, vocab_offsets = get_bytes_and_offsets(words.vocabulary)
    line_counts, dup_lines, dup_line_chars = _compute_line_stats(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.sum_by_text(
            sum_segments(np.isin(vocab_bytes, list(SYMBOLS)), vocab_offsets)
        ),
        "n_dup_lines": dup_lines,
    }
    char_counts = {"dup_line_char_share": dup_line_chars}
    for length, starts, frequencies in _find_repeated_ngrams(
        words, max(COVERAGE_NGRAM_LENGTHS)
    ):
        text_indices = words.text_of[starts]
        ends = starts + length
        if length in TOP_NGRAM_LENGTHS:
            max_chars = char_counts[f"top_{length}gram_share"] = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(
                max_chars,
                text_indices,
                frequencies * (char_offsets[ends] - char_offsets[starts]),
            )
            continue
        # Truncate each n-gram at the start of the next to avoid double-counting overlaps.
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        char_counts[f"dup_{length}gram_share"] = np.bincount(
            text_indices, char_offsets[ends] - char_offsets[starts], len(texts)
        )
        if length == WINDOW_WORDS:
            counts["n_repeat_words"] = np.bincount(
                text_indices, ends - starts, len(texts)
            )
    shares = {
        name: np.minimum(count / np.maximum(word_chars, 1), 1)
        for name, count in char_counts.items()
    }
    shares["dup_line_share"] = dup_lines / np.maximum(line_counts, 1)
    columns = [
        *(counts[name].astype(np.int64) for name in COUNT_COLUMNS),
        *(shares[name] for name in SHARE_LIMITS),
    ]
    return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, *SHARE_LIMITS])


def _find_repeated_ngrams(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(length, starts, frequencies)` for n-grams repeated within a text, for lengths 2 to `max_length`.

    An n-gram can only repeat if its first n - 1 words do, so the rolling hash is only extended for repeated prefixes.
    """
    unigram_hashes = hashes = mix64(words.text_of << 32 | words.codes)
    starts = np.arange(len(unigram_hashes))
    text_end = words.bounds[1:][words.text_of]
    for length in range(2, max_length + 1):
        in_bounds = starts + length <= text_end[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * GOLDEN_RATIO_64 + unigram_hashes[starts + length - 1]
        )
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequencies = counts[ngram_ids]
        starts = starts[frequencies > 1]
        hashes = hashes[frequencies > 1]
        yield length, starts, frequencies[frequencies > 1]


def _compute_line_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines, duplicates of earlier lines, and word characters in the duplicates."""
    line_lists = pc.split_pattern(texts, "\n")
    non_blank = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())), 0
    )
    lines = line_lists.flatten().filter(non_blank)
    text_indices = offsets_to_segment_ids(line_lists.offsets.to_numpy())[
        non_blank.to_numpy(zero_copy_only=False)
    ]
    _, first_indices = np.unique(
        text_indices << 32 | pc.dictionary_encode(lines).indices.to_numpy(),
        return_index=True,
    )
    dup_indices = np.delete(np.arange(len(lines)), first_indices)
    words = TokenizedTexts.of(lines.take(dup_indices))
    char_counts = words.sum_by_text(pc.utf8_length(words.vocabulary).to_numpy())
    return (
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(text_indices[dup_indices], minlength=len(texts)),
        np.bincount(text_indices[dup_indices], char_counts, len(texts)),
    )
