"""Per-group range checks for numeric columns, based on exact percentiles of trusted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.cells import cells
from feedwarden.operators.ordering import exact_percentile, add_running_totals
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.versions import VersionedFolder


class RangeLimits(VersionedFolder):
    """Persisted range limits with schema `(column_name, <group>, trained_on, low_limit, high_limit)`."""

    def learn(
        self,
        training_df: DataFrame,
        columns: Sequence[str],
        group: str,
        tail_percent: int = 1,
        min_values: int = 10,
    ) -> None:
        """Write a new version of the limits, excluding `tail_percent` per tail, for groups with at least `min_values`."""
        keys = ["column_name", group]
        histogram_df = (
            cells(training_df, columns, [group])
            .dropna()
            .groupBy(*keys, "value")
            .agg(F.count("*").alias("n"))
        )
        limits_df = (
            add_running_totals(histogram_df, ["value"], ["n"], keys)
            .groupBy(*keys)
            .agg(
                F.sum("n").alias("trained_on"),
                exact_percentile("value", "n", tail_percent).alias("low_limit"),
                exact_percentile("value", "n", 100 - tail_percent).alias("high_limit"),
            )
        )
        with self.new_version(columns=list(columns), group=group) as version:
            limits_df.filter(F.col("trained_on") >= min_values).write.parquet(
                f"{version.path}/limits"
            )

    def check(self, typed_df: DataFrame) -> DataFrame:
        """Return the limits with counts of the release's values that were `checked`, `too_low` and `too_high`."""
        metadata = self.current().note
        limits_df = self.read("limits")
        keys = ["column_name", metadata["group"]]
        value = F.col("value")
        values_df = cells(
            typed_df, metadata["columns"], ["row_id", metadata["group"]]
        ).dropna()
        counts_df = (
            join_lookup(values_df, limits_df, keys)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("checked"),
                F.count_if(value < F.col("low_limit")).alias("too_low"),
                F.count_if(value > F.col("high_limit")).alias("too_high"),
            )
        )
        return limits_df.join(counts_df, keys, "left").fillna(
            0, ["checked", "too_low", "too_high"]
        )
