"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS
from feedwarden.operators import estimates
from feedwarden.queries import inputs, profiles, rules
from tests.samples import collect_tuples


@pytest.fixture(params=["usual_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def series(spark, folder):
    rows_by_release = defaultdict(list)
    for row in inputs.read_typed_history(spark, folder).toArrow().to_pylist():
        rows_by_release[row["release_no"]].append(row)
    return rows_by_release


def test_approx_distinct_counts_within_tolerance(spark, folder, series):
    actual = profiles.approx_distinct_profile(spark, folder).collect()
    assert len(actual) == len(series) * len(LOANS.public_columns)
    for release_no, column, non_null_count, estimate in actual:
        values = [row[column] for row in series[release_no] if row[column] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_release_overlap_within_tolerance(spark, folder, series):
    keys = {
        release_no: {tuple(row[name] for name in LOANS.key) for row in rows}
        for release_no, rows in series.items()
    }
    actual = collect_tuples(profiles.approx_release_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(sorted(keys), 2))
    for a, b, *estimated_counts in actual:
        exact_counts = [
            len(keys[a]),
            len(keys[b]),
            len(keys[a] | keys[b]),
            len(keys[a] & keys[b]),
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    df = spark.range(900_000).withColumn("release", F.explode(F.lit([1, 2])))
    sketches_df = estimates.key_sketches(
        df.filter("if(release = 1, id < 600000, id >= 400000)"), ["id"], "release"
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 2**20
    assert estimates.estimate_release_overlap(sketches_df, "release").first()[
        2:
    ] == pytest.approx((6e5, 5e5, 9e5, 2e5), rel=0.03)


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    tables = {
        side: inputs.typed(spark, folder, "loans", side).toArrow()
        for side in ("previous", "current")
    }
    actual = profiles.approx_number_quantiles(spark, folder).collect()
    assert len(actual) == 60
    for side, column, percentile, n, estimate in actual:
        values = sorted(tables[side][column].drop_null().to_pylist())
        assert n == len(values) and estimate in (values or [None])
        if values:
            tolerance = 0.001 * n + 1
            assert (
                bisect_left(values, estimate) - tolerance
                <= n * percentile / 100
                <= bisect_right(values, estimate) + tolerance
            )


def test_sampled_failure_rates_within_tolerance(spark, folder):
    exact_by_rule = {
        row.rule_id: row
        for row in rules.rule_summary(spark, folder).filter("feed = 'loans'").collect()
    }
    actual = collect_tuples(profiles.sampled_rule_rates(spark, folder))
    assert {row[0] for row in actual} == set(exact_by_rule) - {"U1"}
    for rule_id, sample_size, _, rate in actual:
        row_count = exact_by_rule[rule_id].row_count
        true_rate = exact_by_rule[rule_id].fail_rate
        assert abs(sample_size - row_count / 10) <= 1.5 * math.sqrt(row_count) + 2
        assert abs(rate - true_rate) <= (
            5 * math.sqrt(true_rate * (1 - true_rate) / sample_size) + 5 / sample_size
            if sample_size
            else 0
        )


def test_sampling_is_independent_of_partitioning(spark):
    df = spark.range(2000).toDF("row_id")
    assert collect_tuples(estimates.sample_rows(df, 0.1)) == collect_tuples(
        estimates.sample_rows(df.repartition(5), 0.1)
    )
    assert collect_tuples(estimates.sample_rows(df, 0.1)) != collect_tuples(
        estimates.sample_rows(df, 0.1, seed=1)
    )
