"""Streaming jobs that incrementally update a stored table from a directory of typed Parquet files.

Without ``every``, a job processes the files added since its last run and returns the table.
With a trigger interval such as ``"1 minute"``, it runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from shopweave.analytics.attribution import AttributionWindow
from shopweave.operators.stacking import count_rows_per_frame
from shopweave.plans.defaults import WINDOW_DAYS
from shopweave.sources.raw import RawInputs
from shopweave.sources.schemas import EVENTS, MESSAGES
from shopweave.sources.store import TableStore
from shopweave.streaming import matching, summaries, upserts
from shopweave.streaming.batches import read_feed_stream

_STREAMING_TABLES = (
    upserts.EVENTS,
    upserts.MESSAGE_STATES,
    summaries.DAILY_ENGAGEMENT,
    summaries.SESSIONS,
    matching.CONTACTS,
    matching.PURCHASES,
    matching.MATCHES,
)


def follow_events(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> DataFrame:
    """Ingest shop events into a deduplicated table."""
    store = TableStore(spark, location)
    upserts.ingest_events(
        read_feed_stream(spark, inbox, EVENTS), store, every
    ).awaitTermination()
    return store.snapshot()[upserts.EVENTS.name]


def follow_message_states(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> DataFrame:
    """Upsert exported messages, keeping the latest state of each message."""
    store = TableStore(spark, location)
    upserts.upsert_messages(
        read_feed_stream(spark, inbox, MESSAGES), store, every
    ).awaitTermination()
    return store.snapshot()[upserts.MESSAGE_STATES.name]


def follow_engagement(
    spark: SparkSession,
    inbox: str,
    source: str,
    location: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily counts of clients who open, click and buy, reading campaigns from ``source``."""
    store = TableStore(spark, location)
    messages = read_feed_stream(spark, inbox, MESSAGES)
    campaigns = RawInputs(spark, source).campaigns
    window = AttributionWindow(as_of, window_days)
    summaries.count_engagement(
        messages, campaigns, window, store, every
    ).awaitTermination()
    return store.snapshot()[summaries.DAILY_ENGAGEMENT.name]


def follow_sessions(
    spark: SparkSession, inbox: str, location: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the summary of each shopping session."""
    store = TableStore(spark, location)
    summaries.summarize_sessions(
        read_feed_stream(spark, inbox, EVENTS), store, every
    ).awaitTermination()
    return store.snapshot()[summaries.SESSIONS.name]


def follow_purchases_after_messages(
    spark: SparkSession,
    message_inbox: str,
    event_inbox: str,
    location: str,
    window_days: int = WINDOW_DAYS,
    every: str | None = None,
) -> DataFrame:
    """Count shop purchases per campaign within the attribution window after one of its messages."""
    store = TableStore(spark, location)
    messages = read_feed_stream(spark, message_inbox, MESSAGES)
    events = read_feed_stream(spark, event_inbox, EVENTS)
    matching.match_purchases(
        messages, events, store, window_days, every
    ).awaitTermination()
    return matching.compute_campaign_totals(store.snapshot())


def compact_followed_tables(spark: SparkSession, location: str) -> DataFrame:
    """Compact a streaming job's tables into plain files for any reader. Run between job runs."""
    with TableStore(spark, location).update() as draft:
        existing_tables = [table for table in _STREAMING_TABLES if table.name in draft]
        if not existing_tables:
            raise FileNotFoundError(f"{location} holds no table of a streaming job")
        for table in existing_tables:
            table.compact(draft)
    return count_rows_per_frame(draft, "table_name")
