"""Compare the iterative linkage algorithms with brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count

import pyarrow as pa
import pytest

from feedwarden.contracts import LOANS
from feedwarden.operators.components import connected_components
from feedwarden.operators.linkage import match_in_passes
from feedwarden.queries import inputs, linkage
from tests.samples import collect_tuples


@pytest.fixture(params=["usual_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def releases(spark, folder):
    return [
        {row.row_id: row.asDict() for row in df.collect()}
        for df in inputs.read_typed_pair(spark, folder, "loans")
    ]


def expected_unique_matches(previous, current, fields):
    row_ids_by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((previous, current)):
        for row_id, row in rows.items():
            row_ids_by_key[tuple(row[name] for name in fields)][side].append(row_id)
    return [
        (previous_ids[0], current_ids[0])
        for previous_ids, current_ids in row_ids_by_key.values()
        if len(previous_ids) == len(current_ids) == 1
    ]


def components(edges):
    groups = {}
    for left, right in edges:
        merged = groups.get(left, {left}) | groups.get(right, {right})
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(group), len(group))
        for node, group in groups.items()
        if len(group) > 1
    )


def identifiable(rows):
    return {
        row_id: row
        for row_id, row in rows.items()
        if all(row[name] is not None for name in linkage.IDENTIFYING_FIELDS)
    }


def test_suggested_key_matches_greedy_search(spark, folder, releases):
    steps, key_fields = [], []
    while remaining := sorted(set(linkage.KEY_CANDIDATES) - set(key_fields)):
        name, score = Counter(
            {
                name: len(expected_unique_matches(*releases, [*key_fields, name]))
                for name in remaining
            }
        ).most_common(1)[0]
        if score <= (steps[-1][2] if steps else 0):
            break
        key_fields.append(name)
        steps.append((len(key_fields), name, score))
    assert collect_tuples(linkage.suggest_snapshot_key(spark, folder)) == steps


def test_stepwise_matching_equals_reference_implementation(spark, folder, releases):
    pairs = []

    def run_pass(fields, round_no, pass_no):
        matches = expected_unique_matches(*releases, fields)
        for previous_id, current_id in matches:
            del releases[0][previous_id], releases[1][current_id]
            pairs.append((previous_id, current_id, round_no, pass_no))
        return len(matches)

    run_pass(LOANS.key, 0, 1)
    releases[:] = map(identifiable, releases)
    passes = [
        set(linkage.EXTENDED_KEY) - {name}
        for name in (None, *linkage.KEY_RELAXATION_ORDER)
    ]
    for round_no in count(1):
        if not sum(
            run_pass(fields, round_no, pass_no)
            for pass_no, fields in enumerate(passes, 2)
        ):
            break
    assert collect_tuples(linkage.stepwise_matching(spark, folder)) == sorted(pairs)


def test_earlier_matches_disambiguate_later_passes(spark):
    def make_release_df(key):
        chain = {"a": [0, 1, 1, 2, 2, 9, 9], "b": [0, 0, 1, 1, 2, 2, 2]}
        return spark.createDataFrame(
            pa.table({"row_id": range(7), "key": [key] * 7} | chain)
        )

    matches_df = match_in_passes(
        make_release_df("old"), make_release_df("new"), ["key"], [["b"], ["a"]]
    )
    assert collect_tuples(matches_df) == [
        (0, 0, 1, 3),
        (1, 1, 2, 2),
        (2, 2, 2, 3),
        (3, 3, 3, 2),
        (4, 4, 3, 3),
    ]


def test_lookalike_groups_match_pairwise_comparison(spark, folder, releases):
    by_lender = defaultdict(list)
    for row in identifiable(releases[1]).values():
        by_lender[row["lender_id"]].append(row)
    similar_pairs = [
        (left["row_id"], right["row_id"])
        for rows in by_lender.values()
        for left, right in combinations(rows, 2)
        if sum(left[name] != right[name] for name in LOANS.key) <= 1
    ]
    assert collect_tuples(linkage.lookalike_loan_groups(spark, folder)) == components(
        similar_pairs
    )


@pytest.mark.parametrize("batch_rows", ["1", "50"])
def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, as_if_large, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1100)),
        (7777, 7777),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges))))
    ).repartition(4)
    assert collect_tuples(connected_components(edges_df)) == components(edges)
