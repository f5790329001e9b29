"""Split pairwise comparisons within groups into tiles of bounded size to handle skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import StagingArea

TILE_KEY_COLUMNS = ("group", "low_slice", "high_slice")


def replicate_to_tiles(
    members: DataFrame, slice_rows: int, scratch: StagingArea
) -> DataFrame:
    """Replicate `(group, member, label, ...)` rows so that any two group members with different labels share a tile.

    Members with the same label are already known to match, so a group with a single label produces no tiles.
    A small group is one tile. A large group is hash-partitioned into slices of about `slice_rows` rows, and each tile
    compares either one slice with itself or an `upper` slice with a lower one. The most frequent label gets dedicated
    slices that are never compared with each other, so cost is linear in the number of its duplicates.
    """
    label_counts = members.groupBy("group", "label").count()
    group_size = F.sum("count")
    top_label_count = F.max("count")
    is_large = group_size > 2 * slice_rows
    layout = label_counts.groupBy("group").agg(
        (top_label_count < group_size).alias("mixed"),
        F.when(is_large, F.max_by("label", "count")).alias("settled_label"),
        F.when(is_large, F.ceil(top_label_count / slice_rows))
        .otherwise(0)
        .alias("settled_slices"),
        F.when(is_large, F.ceil((group_size - top_label_count) / slice_rows))
        .otherwise(1)
        .alias("open_slices"),
    )
    layout = scratch.stage(layout.filter("mixed").drop("mixed"))

    has_top_label = F.col("label") == F.col("settled_label")
    member_hash = F.xxhash64("member")
    n_regular_slices = F.col("open_slices")
    n_top_slices = F.col("settled_slices")
    slice_id = F.when(
        has_top_label, n_regular_slices + F.pmod(member_hash, n_top_slices)
    ).otherwise(F.pmod(member_hash, n_regular_slices))
    n_replicas = F.when(has_top_label, n_regular_slices).otherwise(
        n_regular_slices + n_top_slices
    )
    replicated = join_lookup(members, layout, ["group"], identity=["member"]).select(
        *members.columns,
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("other"),
    )
    return replicated.select(
        *members.columns,
        F.least("own", "other").alias("low_slice"),
        F.greatest("own", "other").alias("high_slice"),
        (F.col("own") > F.col("other")).cast("byte").alias("upper"),
    )
