"""Tests for repetition metrics against a pure-Python reference implementation."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm.repetition import (
    RepetitionRules,
    check_repetition,
    measure_repetition,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def expected_repetition_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(split_words(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }
        if n < 5:
            top_ngram_chars = max(
                (
                    count * len("".join(ngram))
                    for ngram, count in ngram_counts.items()
                    if count > 1
                ),
                default=0,
            )
            metrics[f"top_{n}gram_share"] = min(top_ngram_chars / max(word_chars, 1), 1)
        else:
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[i]) for i in repeated_positions
            ) / max(word_chars, 1)
        if n == 5:
            metrics["n_repeat_words"] = len(repeated_positions)
    return metrics


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "é# ", "a\n", " ", "\n", "\r"]), max_size=60
        ),
        max_size=5,
    )
)
def test_texts_in_same_batch_are_measured_independently(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    for text, metrics in zip(
        texts, measure_repetition(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert metrics == pytest.approx(expected_repetition_metrics(text))


def test_edge_case_and_long_texts_are_measured_without_truncation(spark, small_batches):
    passage = generate_text(2, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} {generate_text(1, 400_000)} {passage}",
        " ".join(random.Random(1).choices("ab", k=300)),
    ]
    results = collect_by_id(
        check_repetition(with_conflicting_columns(documents(spark, texts))).drop("text")
    )
    for doc_id, text in enumerate(texts):
        expected = expected_repetition_metrics(text)
        assert {name: results[doc_id][name] for name in expected} == pytest.approx(
            expected
        )
    assert (
        results[0].base_failed and not results[0].kept and results[0].score == "theirs"
    )


def test_rules_fail_only_beyond_their_thresholds(spark):
    def make_unique_words(num_words, word_prefix="w"):
        return " ".join(f"{word_prefix}{i:06d}" for i in range(num_words))

    repeat_template = "a b c d e {} a b c d e"
    texts = [
        make_unique_words(9),
        make_unique_words(10),
        repeat_template.format(make_unique_words(40)),
        repeat_template.format(make_unique_words(39)),
    ]
    texts.append(
        "\n".join(
            [make_unique_words(60), "menu", "menu", make_unique_words(60, "v"), "menu"]
        )
    )
    result_df = (
        check_repetition(documents(spark, texts))
        .orderBy("doc_id")
        .select("base_failed", "failed_rules", "kept")
    )
    assert list(map(tuple, result_df.collect())) == [
        (True, [], False),
        (False, [], True),
        (False, [], True),
        (True, [], False),
        (False, ["dup_line_share"], False),
    ]
    assert (
        check_repetition(documents(spark, texts), RepetitionRules(0, 100, {}))
        .filter("kept")
        .count()
        == 5
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        check_repetition(
            documents(spark, [{"doc_id": None, "text": generate_text(1, 30)}] * 2)
        )
        .filter("kept")
        .count()
        == 2
    )
    assert check_repetition(documents(spark, [])).collect() == []
