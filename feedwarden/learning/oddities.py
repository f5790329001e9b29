"""Detect anomalous rows that pass every rule but contain value combinations rarely seen in earlier releases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.ordering import add_row_numbers
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.tables import write_table
from feedwarden.sources.versions import VersionedFolder


class CooccurrenceModel(VersionedFolder):
    """Persisted co-occurrence counts for pairs of feature values.

    `traits` are coarse features derived from typed columns, such as the order of magnitude of an amount. Each of the
    `expectations` is a pair of feature names `(feature, given)`. A row's *surprisal* for a pair is how much rarer its
    feature value is than the most frequent value among rows with the same `given`, in bits. Contexts with few
    training rows produce low scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        traits: Mapping[str, Column],
        expectations: Sequence[tuple[str, str]],
    ):
        super().__init__(spark, root)
        self.traits = traits
        self.expectations = expectations

    def learn(self, training_df: DataFrame) -> None:
        with self.new_version(expectations=self.expectations) as version:
            counts_df = (
                self._observations(training_df)
                .groupBy("context", "combination")
                .agg(F.count("*").alias("seen"))
            )
            max_counts_df = (
                write_table(counts_df, f"{version.path}/seen")
                .groupBy("context")
                .agg(F.max("seen").alias("usual"))
            )
            max_counts_df.write.parquet(f"{version.path}/usual")

    def rank(self, typed_df: DataFrame) -> DataFrame:
        """Rank all rows by descending total surprisal as `(place, row_id, score, oddest)`; `oddest` names the top pair."""
        observations_df = join_lookup(
            self._observations(typed_df), self.read("usual"), ["context"], "left"
        )
        observations_df = join_lookup(
            observations_df, self.read("seen").drop("context"), ["combination"], "left"
        ).fillna(0)
        # Round to integer millibits so that the sum is order-independent and the ranking is deterministic.
        surprisal = F.round(
            F.log2((F.col("usual") + 1) / (F.col("seen") + 1)) * 1000
        ).cast("bigint")
        num_expectations = len(self.expectations)
        expectation_names = F.lit(
            [f"{feature} for its {given}" for feature, given in self.expectations]
        )
        top_expectation = F.max_by(
            "expectation", surprisal * num_expectations - F.col("expectation")
        )
        scores_df = observations_df.groupBy("row_id").agg(
            (F.sum(surprisal) / 1000).alias("score"),
            F.when(
                F.max(surprisal) > 0, F.get(expectation_names, top_expectation)
            ).alias("oddest"),
        )
        return add_row_numbers(scores_df, [F.desc("score"), "row_id"], "place")

    def _observations(self, typed_df: DataFrame) -> DataFrame:
        """For each row and expectation, hash the conditioning value (`context`) and both values (`combination`)."""

        def hash_feature_pair(feature: str, given: str) -> Column:
            context_hash = F.xxhash64(F.lit(f"{feature}|{given}"), given)
            return F.struct(
                context_hash.alias("context"),
                F.xxhash64(context_hash, feature).alias("combination"),
            )

        features_df = typed_df.select(
            "row_id", *(expr.alias(name) for name, expr in self.traits.items())
        )
        exploded_hashes = F.posexplode(
            F.array(*(hash_feature_pair(*pair) for pair in self.expectations))
        ).alias("expectation", "hashes")
        return features_df.select("row_id", exploded_hashes).select(
            "row_id", "expectation", "hashes.*"
        )
