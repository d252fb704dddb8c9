"""Match shop purchases to preceding messages across two streams.

A stream-stream join would produce every purchase-message pair for a user. To avoid that, time is
bucketed into periods the length of the matching window. A purchase is within the window of a
campaign's message if and only if it follows that campaign's first message in the same period, or
falls within the window of its last message in the previous period. The matches for each user,
campaign and period are therefore stored as those two time bounds and a count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopweave.concurrency import run_concurrently
from shopweave.functions.measures import days, time_bucket
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.merging import MergeRule
from shopweave.operators.ordered import running_sum
from shopweave.operators.stacking import union_all
from shopweave.sources.store import Draft, Snapshot, TableStore
from shopweave.streaming.batches import apply_batches
from shopweave.streaming.merged_table import MergedTable

_CAMPAIGN_KEY = ["campaign_id", "message_type"]
_PERIOD_USER_KEY = ["period", "user_id"]
_MATCH_BOUND_AGGREGATES = {"matched_until": "max", "matched_after": "min"}

# Both inputs are stored sorted by period and user, so each batch can skip most of the stored data.
CONTACTS = MergedTable(
    "contacts",
    MergeRule([*_PERIOD_USER_KEY, *_CAMPAIGN_KEY], combined=_MATCH_BOUND_AGGREGATES),
    tuple(_PERIOD_USER_KEY),
)
PURCHASES = MergedTable(
    "purchases",
    MergeRule([*_PERIOD_USER_KEY, "product_id", "event_time"]),
    tuple(_PERIOD_USER_KEY),
)
# Bounds only widen and counts only increase, so min/max aggregation yields the current values.
MATCHES = MergedTable(
    "matches",
    MergeRule(
        [*_PERIOD_USER_KEY, *_CAMPAIGN_KEY],
        combined=_MATCH_BOUND_AGGREGATES | {"purchases": "max"},
    ),
)


def match_purchases(
    messages: DataFrame,
    events: DataFrame,
    store: TableStore,
    window_days: int = 30,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``MATCHES``, regardless of which side of a match arrives first.

    Each row counts a user's ``PURCHASES`` in a period that follow a campaign's message: those up to
    ``matched_until`` or after ``matched_after``. A store's window cannot be changed once set.
    """
    if store.snapshot().notes.get("window_days", window_days) != window_days:
        raise ValueError(f"{store.location} was started with another window")

    def to_period(time_col: str) -> Column:
        return time_bucket(time_col, window_days)

    # Each message sets a lower bound in its own period and an upper bound in the next.
    window_end = F.col("sent_at") + days(window_days)
    bounds_expr = "stack(2, own, NULL, sent_at, own + 1, expiry, NULL)"
    contacts = messages.withColumns(
        {"own": to_period("sent_at"), "expiry": window_end}
    ).selectExpr(
        "user_id",
        *_CAMPAIGN_KEY,
        f"{bounds_expr} AS (period, matched_until, matched_after)",
    )
    purchases = events.filter("event_type = 'purchase'").select(
        to_period("event_time").alias("period"), "user_id", "product_id", "event_time"
    )
    sources = {
        CONTACTS.name: (CONTACTS, contacts, "campaign_id"),
        PURCHASES.name: (PURCHASES, purchases, "event_time"),
    }

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)

        def upsert_source(table_name: str) -> None:
            table, source_df, required_col = sources[table_name]
            table.upsert(
                draft,
                batch_df.filter(F.isnotnull(required_col)).select(*source_df.columns),
            )

        run_concurrently(batch_df.sparkSession, sources, upsert_source)
        _recompute_matches(
            draft, materialize(batch_df.select(*_PERIOD_USER_KEY).distinct())
        )
        draft.notes["window_days"] = window_days

    return apply_batches(
        union_all([contacts, purchases]), store, process_batch, trigger_interval
    )


def compute_campaign_totals(snapshot: Snapshot) -> DataFrame:
    """Count the matched purchases and distinct buyers per campaign as of ``snapshot``."""
    return (
        snapshot[MATCHES.name]
        .groupBy(*_CAMPAIGN_KEY)
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def _recompute_matches(draft: Draft, affected_keys: DataFrame) -> None:
    """Recompute matches for the users and periods in a batch, reading only those periods."""
    periods = [
        row.period for row in affected_keys.select("period").distinct().collect()
    ]
    contacts, purchases = (
        draft.read_segments(table.name).filter(F.col("period").isin(periods))
        for table in (CONTACTS, PURCHASES)
    )
    purchases = materialize(
        skew_join(purchases, affected_keys, _PERIOD_USER_KEY, "left_semi").distinct()
    )
    MATCHES.upsert(draft, _count_matches(contacts, purchases))


def _count_matches(contacts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count matches with a running sum per user and period, excluding purchases between the bounds."""
    # Materializing the buyer totals tells Spark whether they are small enough to broadcast,
    # which avoids shuffling the contacts of other users.
    buyer_totals = materialize(
        purchases.groupBy(*_PERIOD_USER_KEY).agg(F.count("*").alias("total"))
    )
    bounds_rule = MergeRule(
        [*_PERIOD_USER_KEY, *_CAMPAIGN_KEY, "total"], combined=_MATCH_BOUND_AGGREGATES
    )
    bounds = bounds_rule.apply(contacts.join(buyer_totals, _PERIOD_USER_KEY))
    bound_events = bounds.selectExpr(
        "*", "stack(2, 'until', matched_until, 'after', matched_after) AS (mark, time)"
    )
    timeline = union_all(
        [
            bound_events.filter("time IS NOT NULL"),
            purchases.withColumnRenamed("event_time", "time"),
        ]
    )
    purchases_first_order = ["time", F.isnotnull("mark"), "product_id"]
    running_counts = running_sum(
        timeline,
        _PERIOD_USER_KEY,
        purchases_first_order,
        F.isnull("mark").cast("int"),
        "so_far",
    )
    counts_at_bounds = (
        running_counts.filter("mark IS NOT NULL")
        .groupBy(*bounds.columns)
        .agg(
            F.expr("max(so_far) FILTER (WHERE mark = 'until') AS early"),
            F.expr("max(so_far) FILTER (WHERE mark = 'after') AS not_late"),
        )
    )
    unmatched_count = F.expr("greatest(nvl(not_late, total) - nvl(early, 0), 0)")
    return counts_at_bounds.withColumn(
        "purchases", F.col("total") - unmatched_count
    ).filter("purchases > 0")
