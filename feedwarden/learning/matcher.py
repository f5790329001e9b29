"""Record linkage across releases, using a classifier trained on manually labeled pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.contracts import Contract
from feedwarden.functions.measures import nested_literal
from feedwarden.learning.stored import StoredModel
from feedwarden.operators.linkage import generate_candidate_pairs
from feedwarden.operators.matching import (
    SIDES,
    union_releases,
    is_new,
    is_removed,
    match_records,
    is_side,
)
from feedwarden.operators.skew import fits_broadcast
from feedwarden.sources.workspace import StagingArea, stage

PAIR_ID_COLUMNS = ["previous_row_id", "current_row_id"]
MATCH_THRESHOLD = 0.5
MIN_AGREEING_KEY_FIELDS = 3


def add_agreement_features(
    pairs_df: DataFrame,
    previous_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Add `agrees`, an array with a null-safe equality flag (1 or 0) per column. Pairs with a missing row are dropped.

    `pairs_df` should be a materialized table of IDs and flags. If it is small, a broadcast semi join ensures that only
    the rows it references are parsed. Rows are joined as one hash per column to avoid shuffling long strings.
    """
    hashes = F.array(*map(F.xxhash64, columns))
    pair_ids_df = pairs_df.select(*PAIR_ID_COLUMNS)
    can_broadcast = fits_broadcast(pairs_df.count(), row_bytes=32)
    for side, release_df in zip(SIDES, (previous_df, current_df)):
        id_col = f"{side}_row_id"
        if can_broadcast:
            release_df = release_df.join(
                F.broadcast(pair_ids_df.select(F.col(id_col).alias("row_id"))),
                "row_id",
                "left_semi",
            )
        pairs_df = pairs_df.join(
            release_df.select("row_id", hashes).toDF(id_col, f"_{side}").hint("merge"),
            id_col,
        )
    agrees = F.zip_with(
        "_previous",
        "_current",
        lambda previous_hash, current_hash: (previous_hash == current_hash).cast(
            "double"
        ),
    )
    return pairs_df.withColumn("agrees", agrees).drop("_previous", "_current")


@dataclass(frozen=True)
class RecordMatcher(StoredModel):
    """A logistic regression: each of the `columns` that agrees adds its weight to the log-odds of a match."""

    columns: list[str]
    weights: list[float]
    intercept: float

    @classmethod
    def train(
        cls, features_df: DataFrame, label_col: str, columns: Sequence[str]
    ) -> RecordMatcher:
        """Fit on the materialized output of `add_agreement_features`, using rows whose boolean `label_col` is not null.

        Training requires examples of both classes. Without them, fall back to equal weights and predict a match when
        at least 90% of the columns agree.
        """
        labeled_df = features_df.filter(F.isnotnull(label_col))
        if not labeled_df.agg(F.bool_or(label_col) & ~F.bool_and(label_col)).first()[0]:
            return cls(list(columns), [1.0] * len(columns), -0.9 * len(columns))
        training_df = labeled_df.select(
            array_to_vector("agrees").alias("features"),
            F.col(label_col).cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=0.002, maxIter=40, tol=1e-4).fit(
            training_df
        )
        return cls(
            list(columns), model.coefficients.toArray().tolist(), model.intercept
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `score`, the estimated match probability, and `predicted`, whether it reaches the match threshold."""
        terms = F.zip_with(
            "agrees",
            nested_literal(self.weights, "array<double>"),
            lambda agrees, weight: agrees * weight,
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        scored_df = features_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
        return scored_df.withColumn("predicted", F.col("score") >= MATCH_THRESHOLD)


def evaluate(scored_df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute accuracy, precision and recall over the labeled pairs. Undefined metrics are None."""
    actual = F.col(label_col)
    predicted = F.col("predicted")
    true_positives = F.count_if(actual & predicted)
    metrics_df = scored_df.filter(actual.isNotNull()).agg(
        F.count("*").alias("labels"),
        F.avg((actual == predicted).cast("int")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )
    return metrics_df.first().asDict()


def link_revised_records(
    previous_df: DataFrame,
    current_df: DataFrame,
    contract: Contract,
    matcher: RecordMatcher,
    stable_columns: Sequence[str],
) -> DataFrame:
    """Propose one-to-one links `(previous_row_id, current_row_id, score)` between removed and new rows.

    The blocking keys are each half of the key, the loose key, and the `stable_columns` that revisions do not change.
    Oversized blocks are split on the matcher's other columns, in two orders, so that no single changed value causes
    a pair to be missed.
    """
    key_columns = list(contract.key)
    volatile_columns = {
        *key_columns,
        *contract.compare.expected_changes,
        contract.as_of,
    }
    split_columns = [
        name
        for _, name in sorted(zip(matcher.weights, matcher.columns), reverse=True)
        if name not in volatile_columns
    ]
    split_orders = [
        [*split_columns[::2], *split_columns[1::2], *key_columns],
        [*split_columns[1::2], *split_columns[::2], *reversed(key_columns)],
    ]
    blocking_keys = [
        fields
        for fields in (
            key_columns[::2],
            key_columns[1::2],
            contract.loose_key,
            stable_columns,
        )
        if fields
    ]
    with StagingArea(previous_df.sparkSession, "revisions") as staging:
        unmatched_ids_df = staging.stage(
            match_records(previous_df, current_df, key_columns)
            .filter(is_new() | is_removed())
            .select(*PAIR_ID_COLUMNS)
        )
        side_dfs = (
            release_df.join(
                unmatched_ids_df.select(
                    F.col(f"{side}_row_id").alias("row_id")
                ).dropna(),
                "row_id",
                "left_semi",
            )
            for side, release_df in zip(SIDES, (previous_df, current_df))
        )
        unmatched_df = staging.stage(
            union_releases(*side_dfs, ["row_id", *contract.public_columns])
        )
        candidates_df = staging.stage(
            generate_candidate_pairs(
                unmatched_df, blocking_keys, split_orders, staging
            ).distinct()
        )
        features_df = add_agreement_features(
            candidates_df,
            *(unmatched_df.filter(is_side(side)) for side in SIDES),
            matcher.columns,
        )
        agreeing_key_fields = sum(
            F.col("agrees")[list(matcher.columns).index(name)] for name in key_columns
        )
        scored_df = staging.stage(matcher.score(features_df))
        matches_df = scored_df.filter(
            F.col("predicted") & (agreeing_key_fields >= MIN_AGREEING_KEY_FIELDS)
        )
        return select_one_to_one_matches(matches_df.select(*PAIR_ID_COLUMNS, "score"))


def select_one_to_one_matches(scored_df: DataFrame) -> DataFrame:
    """Repeatedly select mutual best matches and drop the other pairs involving the matched rows.

    This is equivalent to greedy matching by descending `score`. All pairs for a row are processed in one task, so
    there should be few of them; in `link_revised_records` a row has at most four per block.
    """
    sort_order = F.desc("score"), F.xxhash64(*PAIR_ID_COLUMNS), *PAIR_ID_COLUMNS
    pair_rank = F.greatest(
        *(
            F.row_number().over(Window.partitionBy(id_col).orderBy(*sort_order))
            for id_col in PAIR_ID_COLUMNS
        )
    )
    match_dfs = []
    while not match_dfs or not scored_df.isEmpty():
        ranked_df = stage(scored_df.withColumn("_place", pair_rank), "placed-pairs")
        match_dfs.append(ranked_df.filter(F.col("_place") == 1).drop("_place"))
        scored_df = ranked_df.filter(F.col("_place") > 1).drop("_place")
        for id_col in PAIR_ID_COLUMNS:
            scored_df = scored_df.join(
                match_dfs[-1].select(id_col), id_col, "left_anti"
            )
    return reduce(DataFrame.unionByName, match_dfs)
