"""Tests for model-based checks: accuracy on held-out data and behaviour on malformed or empty input."""

import math
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS
from feedwarden.learning.matcher import (
    PAIR_ID_COLUMNS,
    RecordMatcher,
    select_one_to_one_matches,
    link_revised_records,
)
from feedwarden.learning.oddities import CooccurrenceModel
from feedwarden.learning.rates import RateModel
from feedwarden.queries import comparison, inputs, learned, verdicts
from feedwarden.sources.versions import VersionedFolder
from tests.samples import loan, collect_tuples, typed


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def outcomes(spark, folder):
    rows = comparison.match_records(spark, folder).toArrow().to_pylist()
    return [
        {row["row_id"]: row for row in rows if row["release_name"] == side}
        for side in ("previous", "current")
    ]


def held_out(spark, folder):
    return inputs.table(spark, folder, "match_reviews").filter("held_out").collect()


def test_matcher_scores_all_held_out_pairs_with_high_accuracy(
    spark, folder, large_folder
):
    previous, current = outcomes(spark, folder)
    pairs = [
        r
        for r in held_out(spark, folder)
        if r.previous_row_id in previous and r.current_row_id in current
    ]
    predictions = {
        row.review_id: row
        for row in learned.train_record_matcher(spark, folder).collect()
    }
    assert set(predictions) == {row.review_id for row in pairs}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    if folder == large_folder:
        is_correct = [
            predictions[row.review_id].predicted == row.same_loan
            for row in pairs
            if row.same_loan is not None
        ]
        assert statistics.mean(is_correct) >= 0.95


def test_links_are_one_to_one_with_high_recall_on_held_out_revisions(
    spark, folder, large_folder
):
    previous, current = outcomes(spark, folder)
    links = collect_tuples(learned.link_revised_loans(spark, folder))
    assert (
        len({link[0] for link in links})
        == len({link[1] for link in links})
        == len(links)
    )
    for previous_id, current_id, score in links:
        assert (previous[previous_id]["outcome"], current[current_id]["outcome"]) == (
            "removed",
            "new",
        ) and 0.5 <= score <= 1
        assert (
            sum(
                previous[previous_id][name] == current[current_id][name]
                for name in LOANS.key
            )
            >= 3
        )
    if folder == large_folder:
        true_matches = [
            (row.previous_row_id, row.current_row_id)
            for row in held_out(spark, folder)
            if row.same_loan
        ]
        revised_pairs = [
            (a, b)
            for a, b in true_matches
            if (previous[a]["outcome"], current[b]["outcome"]) == ("removed", "new")
        ]
        linked_pairs = {link[:2] for link in links}
        assert (
            len(revised_pairs) >= 100
            and statistics.mean(pair in linked_pairs for pair in revised_pairs) >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, usual_folder, monkeypatch):
    baseline = collect_tuples(learned.train_record_matcher(spark, usual_folder))
    read_table = inputs.table

    def read_with_flipped_held_out_labels(spark, folder, name, schema=None):
        df = read_table(spark, folder, name, schema)
        return (
            df.withColumn("same_loan", F.expr("same_loan <> held_out"))
            if name == "match_reviews"
            else df
        )

    monkeypatch.setattr(inputs, "table", read_with_flipped_held_out_labels)
    flipped = collect_tuples(learned.train_record_matcher(spark, usual_folder))
    assert [row[3] for row in flipped] == pytest.approx(
        [row[3] for row in baseline], abs=1e-6
    )


def collect_links(spark, previous, current):
    matcher = RecordMatcher(LOANS.public_columns, [1.0] * 40, -37.0)
    links_df = link_revised_records(
        typed(spark, previous),
        typed(spark, current),
        LOANS,
        matcher,
        learned.STABLE_COLUMNS,
    )
    return collect_tuples(links_df, *PAIR_ID_COLUMNS)


def test_links_similar_records_when_both_are_revised(spark):
    overrides = {
        "borrower_city": "Elsewhere",
        "project_county": "ADDISON",
        "franchise_code": "F1",
    }
    previous = [loan(jobs_supported="3"), loan(jobs_supported="7", **overrides)]
    current = [loan(jobs_supported="8", **overrides), loan(jobs_supported="4")]
    assert collect_links(spark, previous, current) == [(1, 2), (2, 1)]


def test_links_records_when_all_blocks_are_oversized(spark, monkeypatch):
    monkeypatch.setattr("feedwarden.operators.ordering.ONE_RANGE_ROWS", -1)
    rng = random.Random(5)
    columns = (
        "borrower_city",
        "project_county",
        "franchise_code",
        "business_age",
        "bank_city",
        "congressional_district",
    )
    previous = [
        loan(
            jobs_supported=str(n), **{name: str(rng.randrange(30)) for name in columns}
        )
        for n in range(2000)
    ]
    current = [
        row | {"jobs_supported": str(rng.randrange(10**4, 10**9))} for row in previous
    ]
    for row in current[::3]:
        row[rng.choice(columns)] = "changed"
    links = collect_links(spark, previous, current)
    assert sum(
        previous_id == current_id for previous_id, current_id in links
    ) >= 0.85 * len(previous)


def test_rate_model_fits_sparse_latest_year_and_every_category(spark):
    loans_df = spark.range(200_150).selectExpr(
        "id AS row_id",
        "make_date(if(id < 150, 2025, 2015 + id % 10), 3, 1) AS approval_date",
        "5e4 + id % 7 AS gross_approval",
        "string(id % 301) AS processing_method",
        "double(if(id < 150, 11, 5) + id % 301 % 2 * 4) AS interest_rate",
        *(
            f"NULL AS {name}"
            for name in ("fixed_or_variable", "revolver", "collateral")
        ),
    )
    max_error_df = (
        RateModel.train(loans_df)
        .score(loans_df)
        .selectExpr("max(abs(interest_rate - expected_rate))")
    )
    assert max_error_df.first()[0] < 0.1


def test_reuses_saved_model_without_retraining(
    spark, usual_folder, tmp_path, monkeypatch
):
    first_run = collect_tuples(
        learned.expected_rate_model(spark, usual_folder, str(tmp_path))
    )
    monkeypatch.delattr(RateModel, "train")
    assert (
        collect_tuples(learned.expected_rate_model(spark, usual_folder, str(tmp_path)))
        == first_run
    )


def test_one_to_one_matching_falls_back_to_next_best_candidate(spark):
    scored_pairs = pa.table(
        {
            PAIR_ID_COLUMNS[0]: [1, 2, 2, 3],
            PAIR_ID_COLUMNS[1]: [1, 1, 2, 2],
            "score": [0.9, 0.8, 0.7, 0.6],
        }
    )
    assert collect_tuples(
        select_one_to_one_matches(spark.createDataFrame(scored_pairs))
    ) == [(1, 1, 0.9), (2, 2, 0.7)]


def test_rate_model_beats_median_baseline_on_new_loans(spark, folder, large_folder):
    previous, current = outcomes(spark, folder)

    def filter_scorable_rows(rows_by_id):
        non_null_rows = (
            row
            for row in rows_by_id.values()
            if None not in (row["approval_date"], row["interest_rate"])
        )
        return [row for row in non_null_rows if (row["gross_approval"] or 0) > 0]

    predictions = learned.expected_rate_model(spark, folder).collect()
    assert sorted(row.row_id for row in predictions) == sorted(
        row["row_id"] for row in filter_scorable_rows(current)
    )
    assert all(
        math.isfinite(predicted) and suspicious == (abs(rate - predicted) > 3)
        for _, rate, predicted, suspicious in predictions
    )
    if folder == large_folder:
        median = statistics.median(
            row["interest_rate"]
            for row in filter_scorable_rows(previous)
            if 2 <= row["interest_rate"] <= 25
        )
        new_loans = [
            row
            for row in predictions
            if current[row.row_id]["outcome"] == "new" and 2 <= row.interest_rate <= 25
        ]
        mean_abs_error = statistics.mean(
            abs(row.interest_rate - row.expected_rate) for row in new_loans
        )
        assert mean_abs_error <= 0.5 * statistics.mean(
            abs(row.interest_rate - median) for row in new_loans
        )


def test_saved_rate_model_uses_latest_rate_for_unseen_years_and_categories(
    spark, tmp_path
):
    history = [
        loan(approval_date=f"{year}-05-09", interest_rate=rate)
        for year, rate in ((2018, "5"), (2019, "9"))
    ]
    store = VersionedFolder(spark, str(tmp_path))
    RateModel.train(typed(spark, history * 20)).save(store, remark="kept")
    future_loans = [
        loan(
            approval_date="2030-01-01", processing_method="Unheard of", interest_rate=r
        )
        for r in ("9", "4")
    ]
    predictions = collect_tuples(
        RateModel.load(store).score(typed(spark, future_loans)),
        "row_id",
        "expected_rate",
        "suspicious",
    )
    assert predictions == [
        (1, pytest.approx(9, abs=0.1), False),
        (2, pytest.approx(9, abs=0.1), True),
    ]
    assert store.current().note["remark"] == "kept"


def test_rate_model_handles_constant_target(spark):
    model = RateModel.train(typed(spark, [loan()]))
    assert collect_tuples(
        model.score(typed(spark, [loan(gross_approval="5")])), "expected_rate"
    ) == [(7.25,)]


def test_anomalous_combination_of_common_values_ranks_first(spark, tmp_path):
    small = {"gross_approval": "5000"}
    large = {"gross_approval": "2000000"}
    typical_loans = [
        loan(**small, jobs_supported="1"),
        loan(**large, jobs_supported="90"),
    ]
    model = CooccurrenceModel(
        spark, str(tmp_path), learned.build_loan_features(), learned.LOAN_EXPECTATIONS
    )
    model.learn(typed(spark, typical_loans * 31))
    ranking_df = model.rank(
        typed(spark, [*typical_loans, loan(**small, jobs_supported="90")])
    )
    assert collect_tuples(ranking_df) == [
        (1, 3, 5.0, "jobs for its amount"),
        (2, 1, 0.0, None),
        (3, 2, 0.0, None),
    ]


def test_every_valid_row_is_ranked_once(spark, folder):
    valid_df = verdicts.loan_row_status(spark, folder).filter(
        "NOT has_error AND NOT has_warning"
    )
    ranking = collect_tuples(learned.row_anomaly_scores(spark, folder))
    assert sorted(row[1:2] for row in ranking) == collect_tuples(valid_df, "row_id")
    assert [row[0] for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row[2] for row in ranking] == sorted(
        (row[2] for row in ranking), reverse=True
    )
