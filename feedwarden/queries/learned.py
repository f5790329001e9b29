"""Queries that train, save and apply models, using the previous loan release or manual review labels.

Each query takes its own `store` folder. A model saved there by an earlier run is reused without retraining. If no
store is given, the model is kept only for the lifetime of the application's workspace.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.contracts import LOANS
from feedwarden.learning.matcher import (
    PAIR_ID_COLUMNS,
    RecordMatcher,
    evaluate,
    link_revised_records,
    add_agreement_features,
)
from feedwarden.learning.oddities import CooccurrenceModel
from feedwarden.learning.range_limits import RangeLimits
from feedwarden.learning.rates import RateModel
from feedwarden.operators.matching import get_new_records
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.routing import add_row_status
from feedwarden.operators.rules import apply_rules
from feedwarden.queries import inputs
from feedwarden.queries import sql_parts as sql
from feedwarden.sources.versions import VersionedFolder
from feedwarden.sources.workspace import stage, new_workspace_path

log = logging.getLogger(__name__)

RANGE_COLUMNS = ("gross_approval", "interest_rate", "term_months", "jobs_supported")

# Columns unaffected by key revisions, used to match a loan even if several key fields changed.
STABLE_COLUMNS = (
    "lender_id",
    "naics_code",
    "first_disbursement_date",
    "term_months",
    "business_type",
    "fixed_or_variable",
    "revolver",
    "collateral",
)

# Pairs of (feature, conditioning feature), where the first is expected to be predictable from the second.
LOAN_EXPECTATIONS = (
    ("rate", "year"),
    ("status", "year"),
    ("jobs", "amount"),
    ("term", "amount"),
    ("amount", "method"),
    ("guaranteed_share", "method"),
    ("revolving", "method"),
    ("payout_delay", "status"),
    ("borrower_state", "project_state"),
)


def _get_valid_previous_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous release's rows that pass all error-level rules. None of those rules needs key counts."""
    contract = LOANS.row_by_row()
    checked_df = apply_rules(inputs.typed(spark, folder, "loans", "previous"), contract)
    return filter_without_pushdown(
        add_row_status(checked_df, contract), ~F.col("has_error")
    )


def learn_range_limits(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Fit numeric ranges per fiscal year on the previous release's valid rows, and count current outliers."""
    limits = RangeLimits(spark, store or new_workspace_path(spark, "range-limits"))
    if not limits.latest():
        limits.learn(
            _get_valid_previous_loans(spark, folder), RANGE_COLUMNS, group="approval_fy"
        )
    return limits.check(inputs.typed(spark, folder, "loans"))


LEARN_RANGE_LIMITS_SQL = f"WITH {sql.feed_comparison_ctes('loans')} " + sql.union(
    f"""SELECT '{name}' AS column_name, limits.*, count({name}) AS checked,
        count(*) FILTER ({name} < low_limit) AS too_low, count(*) FILTER ({name} > high_limit) AS too_high
    FROM (
        SELECT approval_fy, count(*) AS trained_on, list_sort(list({name}))[(count(*) + 99) // 100] AS low_limit,
            list_sort(list({name}))[(99 * count(*) + 99) // 100] AS high_limit
        FROM p WHERE NOT quarantined AND {name} IS NOT NULL AND approval_fy IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 10) limits
    LEFT JOIN c USING (approval_fy) GROUP BY 2, 3, 4, 5""" for name in RANGE_COLUMNS
)


def _build_labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    labels_df = inputs.table(spark, folder, "match_reviews")
    return stage(
        add_agreement_features(
            labels_df,
            *inputs.read_typed_pair(spark, folder, "loans"),
            LOANS.public_columns,
        ),
        "evidence",
    )


def _train_matcher(features_df: DataFrame) -> RecordMatcher:
    return RecordMatcher.train(
        features_df.filter(~F.col("held_out")), "same_loan", LOANS.public_columns
    )


def train_record_matcher(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Train or load the loan record matcher, score the held-out pairs, and save the model with its metrics."""
    model_store = VersionedFolder(
        spark, store or new_workspace_path(spark, "record-matcher")
    )
    features_df = _build_labelled_features(spark, folder)
    matcher = (
        RecordMatcher.load(model_store)
        if model_store.latest()
        else _train_matcher(features_df)
    )
    scored_df = matcher.score(features_df.filter("held_out"))
    metrics = evaluate(scored_df, "same_loan")
    log.info("record matcher on held-out pairs: %s", metrics)
    matcher.save(model_store, held_out=metrics)
    return scored_df.select("review_id", *PAIR_ID_COLUMNS, "score", "predicted")


def link_revised_loans(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write suggested links between removed and new loans, even if the date, amount, ZIP or state was revised."""
    model_store = VersionedFolder(
        spark, store or new_workspace_path(spark, "record-matcher")
    )
    if not model_store.latest():
        _train_matcher(_build_labelled_features(spark, folder)).save(model_store)
    links_df = link_revised_records(
        *inputs.read_typed_pair(spark, folder, "loans"),
        LOANS,
        RecordMatcher.load(model_store),
        STABLE_COLUMNS,
    )
    return VersionedFolder(spark, f"{model_store.root}/suggestions").write(
        "links", links_df
    )


def expected_rate_model(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Predict each current loan's interest rate and flag outliers. Save the model with error metrics on new loans."""
    previous_df, current_df = inputs.read_typed_pair(spark, folder, "loans")
    model_store = VersionedFolder(
        spark, store or new_workspace_path(spark, "rate-model")
    )
    model = (
        RateModel.load(model_store)
        if model_store.latest()
        else RateModel.train(previous_df)
    )
    scored_df = stage(model.score(current_df), "expected-rates")
    metrics = model.errors(
        scored_df.join(
            get_new_records(inputs.ledger(spark, folder, "loans"), []),
            "row_id",
            "left_semi",
        )
    )
    log.info("rate model on new loans: %s", metrics)
    model.save(model_store, on_new_loans=metrics)
    return scored_df


def build_loan_features() -> dict[str, Column]:
    """Return discretized loan features. Amounts, counts and durations are bucketed on a log2 scale."""

    def log2_bucket(value: Column) -> Column:
        return F.floor(F.log2(value + 1))

    return {
        "year": F.year("approval_date"),
        "rate": F.round("interest_rate"),
        "amount": log2_bucket(F.col("gross_approval")),
        "jobs": log2_bucket(F.col("jobs_supported")),
        "term": log2_bucket(F.col("term_months")),
        "guaranteed_share": F.round(
            F.try_divide("sba_guaranteed", "gross_approval") * 10
        ),
        "payout_delay": log2_bucket(
            F.datediff("first_disbursement_date", "approval_date") / 30
        ),
        "method": F.col("processing_method"),
        "revolving": F.col("revolver"),
        "status": F.col("loan_status"),
        "borrower_state": F.col("borrower_state"),
        "project_state": F.col("project_state"),
    }


def row_anomaly_scores(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Rank the current loans that have no errors or warnings by their co-occurrence anomaly score."""
    model = CooccurrenceModel(
        spark,
        store or new_workspace_path(spark, "loan-habits"),
        build_loan_features(),
        LOAN_EXPECTATIONS,
    )
    if not model.latest():
        model.learn(_get_valid_previous_loans(spark, folder))
    current_df = add_row_status(
        inputs.checked(spark, folder, "loans", also=LOANS.public_columns), LOANS
    )
    return model.rank(
        filter_without_pushdown(current_df, ~F.col("has_error") & ~F.col("has_warning"))
    )
