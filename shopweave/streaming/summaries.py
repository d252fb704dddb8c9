"""Exact streaming distinct counts for daily campaign engagement and shopping sessions.

The state store holds one small row per distinct value rather than a set per group, so a very large
campaign or session is spread across all partitions. Each batch adds only new values to the totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopweave.analytics.attribution import CAMPAIGN_KEY, AttributionWindow
from shopweave.model.campaigns import join_valid_campaigns
from shopweave.model.messages import RESPONSE_TYPES, with_behaviors
from shopweave.operators.merging import MergeRule
from shopweave.sources.store import TableStore
from shopweave.streaming.batches import apply_batches
from shopweave.streaming.merged_table import MergedTable

_CAMPAIGN_DAY_KEY = [*CAMPAIGN_KEY, "activity_date", "interaction_type"]
_SESSION_KEY = ["user_id", "user_session"]
_PRODUCT_COUNTS = {
    "products_viewed": "view",
    "products_carted": "cart",
    "products_purchased": "purchase",
}
_SESSION_TIME_AGGREGATES = {"first_event_at": "min", "last_event_at": "max"}

DAILY_ENGAGEMENT = MergedTable(
    "daily_engagement", MergeRule(_CAMPAIGN_DAY_KEY, combined={"active_clients": "sum"})
)
SESSIONS = MergedTable(
    "sessions",
    MergeRule(
        _SESSION_KEY,
        combined=_SESSION_TIME_AGGREGATES | dict.fromkeys(_PRODUCT_COUNTS, "sum"),
    ),
)


def count_engagement(
    messages: DataFrame,
    campaigns: DataFrame,
    window: AttributionWindow,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``DAILY_ENGAGEMENT`` with counts of clients who open, click or buy per campaign and day.

    ``campaigns`` is the static raw table. Every export of a message is processed, so late arrivals
    update past days.
    """
    attributed_responses = with_behaviors(
        join_valid_campaigns(messages, campaigns), RESPONSE_TYPES
    ).filter(window.covers())
    activity = attributed_responses.selectExpr(
        *CAMPAIGN_KEY,
        "date(happened_first_time) AS activity_date",
        "type AS interaction_type",
        "client_id",
    )
    clients = _aggregate_with_new_flag(activity, activity.columns)
    updates = clients.filter("is_new").selectExpr(
        *_CAMPAIGN_DAY_KEY, "1L AS active_clients"
    )
    return apply_batches(updates, store, DAILY_ENGAGEMENT.upsert, trigger_interval)


def summarize_sessions(
    events: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update ``SESSIONS`` with time ranges and counts of products viewed, carted and purchased."""
    products = _aggregate_with_new_flag(
        events.filter("user_session IS NOT NULL"),
        [*_SESSION_KEY, "event_type", "product_id"],
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
    )
    count_exprs = (
        f"bigint(is_new AND event_type = '{event_type}') AS {name}"
        for name, event_type in _PRODUCT_COUNTS.items()
    )
    updates = products.selectExpr(
        *_SESSION_KEY, "first_event_at", "last_event_at", *count_exprs
    )
    return apply_batches(updates, store, SESSIONS.upsert, trigger_interval)


def _aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Emit one row per key in each batch, setting ``is_new`` if no earlier batch contained the key.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. All rows in a
    batch share the same ``current_timestamp``, even when the batch is replayed.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregations)
    )
