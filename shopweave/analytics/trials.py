"""Incremental campaign lift, measured against a randomised holdout group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.measures import days, time_bucket
from shopweave.operators.joins import skew_join
from shopweave.operators.ranking import keep_first

# The z-score for a 95% confidence interval (1.96), scaled by 100 for lift in percentage points.
_Z_95_PERCENTAGE_POINTS = 196


def trial_outcomes(
    audiences: DataFrame, orders: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return each user's first assignment per campaign and whether they ``bought`` in the window.

    Time is split into buckets of the window's length. A window contains an order if and only if
    the last order in the assignment's bucket is at or after the window start, or the first order in
    the next bucket is at or before the window end. Each assignment therefore joins to at most one
    row, regardless of how many orders the user has.
    """
    bounds_expr = "stack(2, own, ordered_at, NULL, own - 1, NULL, ordered_at) AS (period, here, next)"
    order_bounds = (
        orders.withColumn("own", time_bucket("ordered_at", window_days))
        .selectExpr("user_id", bounds_expr)
        .groupBy("user_id", "period")
        .agg(F.max("here").alias("last_order"), F.min("next").alias("next_order"))
    )
    assignments = keep_first(audiences, ["campaign_id", "user_id"])
    bucketed_assignments = assignments.withColumn(
        "period", time_bucket("assigned_at", window_days)
    )
    window_start = F.col("assigned_at")
    has_order = (F.col("last_order") >= window_start) | (
        F.col("next_order") <= window_start + days(window_days)
    )
    return skew_join(
        bucketed_assignments, order_bounds, ["user_id", "period"], "left"
    ).select(*assignments.columns, has_order.eqNullSafe(True).alias("bought"))


def holdout_lift(outcomes: DataFrame) -> DataFrame:
    """Compute each campaign's lift, with user and buyer counts for the treatment and holdout.

    ``lift`` is the difference in conversion rates in percentage points, ``margin`` is the
    half-width of its 95% confidence interval, and ``extra_buyers`` is the number of incremental
    buyers. All three are null if either group is empty.
    """
    group_counts = outcomes.groupBy("campaign_id").agg(
        F.expr("count_if(NOT held_out) AS messaged_users"),
        F.expr("count_if(held_out) AS held_out_users"),
        F.expr("count_if(bought AND NOT held_out) AS messaged_buyers"),
        F.expr("count_if(bought AND held_out) AS held_out_buyers"),
    )

    def conversion_rate(group: str) -> Column:
        return F.try_divide(f"{group}_buyers", f"{group}_users")

    def variance(group: str) -> Column:
        return F.try_divide(
            conversion_rate(group) * (1 - conversion_rate(group)), f"{group}_users"
        )

    rate_difference = conversion_rate("messaged") - conversion_rate("held_out")
    return group_counts.withColumns(
        {
            "lift": 100 * rate_difference,
            "margin": _Z_95_PERCENTAGE_POINTS
            * F.sqrt(variance("messaged") + variance("held_out")),
            "extra_buyers": F.col("messaged_users") * rate_difference,
        }
    )
