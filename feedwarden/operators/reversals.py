"""Detection of reversals, such as cancelled sales, that exceed the quantity previously booked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.measures import any_of, total
from feedwarden.operators.ordering import add_running_totals
from feedwarden.operators.plan_hints import filter_without_pushdown
from feedwarden.operators.skew import join_lookup
from feedwarden.sources.workspace import stage


def find_unmatched_reversals(
    lines_df: DataFrame,
    account_key: Sequence[str],
    date_col: str,
    signed_quantity: Column,
) -> DataFrame:
    """Find reversals not covered by earlier bookings on the same account, with `unmatched_units` and a `reason`.

    `signed_quantity` is positive for a booking, negative for a reversal and null for other lines. Within a day, bookings
    are applied first, then reversals in `row_id` order. A booked unit can be reversed only once, and a shortfall is
    never carried forward. The reason is `untraceable` (null account or date), `no_sale` (no prior bookings) or
    `exceeds_sales`.

    Balances are aggregated daily, so an account's window holds one row per day regardless of its line count. Running
    totals over individual reversals are computed only for days with a shortfall, using range partitions.
    """
    daily_key = [*account_key, date_col]
    quantity = F.col("_moved")
    reversed_units = F.col("_units")
    lines_df = lines_df.withColumn("_moved", signed_quantity.cast("bigint"))
    reversals_df = stage(
        filter_without_pushdown(lines_df, quantity < 0).withColumn("_units", -quantity),
        "reversals",
    )
    daily_df = lines_df.groupBy(*daily_key).agg(
        total(quantity, where=quantity > 0).alias("_booked"),
        total(quantity).alias("_net"),
    )
    shortfall_days_df = stage(
        _find_shortfall_days(
            filter_without_pushdown(daily_df, ~any_of(map(F.isnull, daily_key))),
            account_key,
            date_col,
        ),
        "short-days",
    )

    candidates_df = stage(
        join_lookup(reversals_df, shortfall_days_df, daily_key, row_bytes=256),
        "short-reversals",
    )
    cumulative_df = add_running_totals(
        candidates_df, ["row_id"], ["_units"], daily_key, candidates_df.count()
    )
    unmatched_df = cumulative_df.withColumn(
        "unmatched_units",
        F.least(reversed_units, F.col("_units_so_far") - F.col("_available")),
    )
    untraceable_df = reversals_df.filter(any_of(map(F.isnull, daily_key)))
    untraceable_df = untraceable_df.withColumns(
        {"unmatched_units": reversed_units, "reason": F.lit("untraceable")}
    )
    output_cols = [*lines_df.drop("_moved").columns, "unmatched_units", "reason"]
    return (
        unmatched_df.filter("unmatched_units > 0")
        .select(*output_cols)
        .union(untraceable_df.select(*output_cols))
    )


def _find_shortfall_days(
    daily_df: DataFrame, account_key: Sequence[str], date_col: str
) -> DataFrame:
    """Find the days on which an account's reversals exceed its available balance.

    The balance is floored at zero, which is equivalent to the running sum minus its running minimum.
    """
    running_window = (
        Window.partitionBy(*account_key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = daily_df.withColumn(
        "_before", F.sum("_net").over(running_window) - F.col("_net")
    )
    opening_balance = F.col("_before") - F.min("_before").over(running_window)
    reason = F.when(F.sum("_booked").over(running_window) == 0, "no_sale").otherwise(
        "exceeds_sales"
    )
    shortfall_days_df = cumulative_df.withColumns(
        {"_opening": opening_balance, "reason": reason}
    ).filter("_opening + _net < 0")
    return shortfall_days_df.select(
        *account_key,
        date_col,
        (F.col("_opening") + F.col("_booked")).alias("_available"),
        "reason",
    )
