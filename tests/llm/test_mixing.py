"""Tests for source mixing against a reference allocation and brute-force subset search."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwarden.llm.mixing import (
    MixBudget,
    bounded_knapsack,
    allocate_budget,
    mix_sources,
    explode_copies,
    assign_cyclic_weights,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.samples import collect_tuples


def expected_allocation(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget.share * sum(sizes.values()) - budget.max_copies * sum(
            sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > budget.max_copies * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: budget.max_copies * sizes[source] for source in capped
            }
        capped |= over_cap


def mixed(docs_df, budget=MixBudget()):
    return mix_sources(
        docs_df, word_count("text"), assign_cyclic_weights(docs_df, (5, 2, 1)), budget
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 6)), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(items, budget):
    sizes, counts = np.array(items, np.int64).reshape(-1, 2).T
    reachable_sums = {
        int(sizes @ np.array(candidate, np.int64))
        for candidate in product(*(range(count + 1) for count in counts))
    }
    selected_counts = bounded_knapsack(sizes, counts, budget)
    assert all(0 <= selected_counts) and all(selected_counts <= counts)
    assert sizes @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(0, 5000)
    counts = 10**10 // (sizes + 10)
    selected_counts = allocate_budget(
        sizes, counts, budget := int(sizes @ counts) // 3, seed=0
    )
    assert sizes @ selected_counts == budget and selected_counts[1:] / counts[
        1:
    ] == pytest.approx(1 / 3, abs=0.001)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_every_source_meets_its_target(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(2)
    sources = ["", "Z", "a", "b10", "b2", "～", "😀", None]
    rows = [
        {"text": "word " * rng.randrange(60), "source": rng.choice(sources)}
        for _ in range(3000)
    ]
    rows += [{"text": text, "source": "Z"} for text in EDGE_CASE_TEXTS] + [
        {"text": "a b c", "source": "a"}
    ] * 1500
    results = mixed(with_conflicting_columns(documents(spark, rows))).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in results:
        source_sizes[row.source] += len(split_words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
    targets = expected_allocation(
        source_sizes, dict(zip(sources, (5, 2, 1) * 3)), MixBudget()
    )
    assert len(results) == len(rows) and all(
        abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sources
    )
    for row in results:
        assert (row.size, row.source_size, row.lot) == (
            len(split_words(row.text)),
            source_sizes[row.source],
            "theirs",
        )
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 2


def test_selection_among_equal_size_documents_depends_only_on_seed(spark):
    def collect_selected_ids(seed, num_partitions):
        docs_df = documents(spark, ["same size"] * 2000, num_partitions)
        return collect_tuples(
            explode_copies(mixed(docs_df, MixBudget(share=0.25, seed=seed))), "doc_id"
        )

    baseline_ids = collect_selected_ids(0, 1)
    assert len(baseline_ids) == 500 and baseline_ids == collect_selected_ids(
        0, 7
    ) != collect_selected_ids(1, 1)


def test_unweighted_sources_get_zero_copies_and_max_copies_is_enforced(spark):
    rows = [
        {"source": source, "n_chars": size}
        for source, size in (("a", 10**9), ("a", None), ("b", 5), ("c", 5))
    ]
    weights_df = spark.createDataFrame(
        pa.table({"source": ["a", "b", "gone"], "weight": [1, None, 9]})
    )
    result_df = mix_sources(
        documents(spark, rows),
        F.col("n_chars"),
        weights_df,
        MixBudget(share=50, max_copies=3),
    )
    assert collect_tuples(result_df, "doc_id", "target", "copies") == [
        (0, 3e9, 3),
        (1, 3e9, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_mixing_handles_duplicate_rows_blank_texts_and_empty_input(spark):
    duplicates_df = documents(spark, [{"doc_id": None, "text": "the same row"}] * 2)
    assert collect_tuples(mixed(duplicates_df, MixBudget(share=0.5)), "copies") == [
        (1,),
        (1,),
    ]
    assert (
        collect_tuples(mixed(documents(spark, [None, " "])), "size", "target", "copies")
        == [(0, 0, 0)] * 2
    )
    assert mixed(documents(spark, [])).collect() == []
