"""Approximate metrics from fixed-size, mergeable sketches, which avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.measures import seconds_between
from shopweave.model.messages import RESPONSE_TYPES, with_behaviors

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_REACH_SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def daily_reach_summaries(messages: DataFrame) -> DataFrame:
    """Compute the raw row count and an HLL sketch of clients per campaign and send date."""
    return messages.groupBy(
        "message_type", "campaign_id", F.col("sent_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("message_rows"),
        F.hll_sketch_agg("client_id", _REACH_SKETCH_PRECISION).alias("clients"),
    )


def campaign_reach(summaries: DataFrame) -> DataFrame:
    """Roll up any subset of daily summaries by campaign, by campaign type and overall."""
    level = F.element_at(
        F.lit(["campaign", "type", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    totals = summaries.rollup("message_type", "campaign_id").agg(
        level.alias("level"),
        F.sum("message_rows").alias("message_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("reach"),
    )
    return totals.select(
        "level", "message_type", "campaign_id", "message_rows", "reach"
    )


def response_delays(sends: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 send-to-response delay in seconds per channel and response type."""
    responses = with_behaviors(sends, RESPONSE_TYPES).filter(
        "happened_first_time >= sent_at"
    )
    delay_seconds = seconds_between(F.col("sent_at"), F.col("happened_first_time"))
    summary = responses.groupBy("channel", "type").agg(
        F.count("*").alias("responses"),
        F.percentile_approx(delay_seconds, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "delays"
        ),
    )
    return summary.selectExpr(
        "channel",
        "type",
        "responses",
        "delays[0] AS p50",
        "delays[1] AS p90",
        "delays[2] AS p99",
    )


def popular_products(
    events: DataFrame,
    event_types: Sequence[str] = ("view", "cart", "purchase"),
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return the products that account for at least ``min_share`` of an event type's rows.

    The frequent-items sketch overestimates counts by less than ``tolerance`` of the type's rows, so
    there are no false negatives and no product below ``min_share - tolerance`` is returned.
    """
    max_items = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = max(max_items, int(4 / tolerance))
    summary = (
        events.filter(F.col("event_type").isin(*event_types))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("type_events"),
            F.expr(
                f"approx_top_k(product_id, {max_items}, {max_items_tracked}) AS top"
            ),
        )
    )
    candidates = summary.selectExpr(
        "event_type", "type_events", "inline(top) AS (product_id, estimated_events)"
    )
    heavy_hitters = candidates.filter(
        F.col("estimated_events") / F.col("type_events") >= min_share
    )
    return heavy_hitters.select(
        "event_type", "product_id", "type_events", "estimated_events"
    )
