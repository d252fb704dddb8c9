"""Jobs that parse and validate the raw CSV feeds into typed tables.

Each job writes valid rows to a table named after the feed, and rejected lines, with their raw text
and rejection reason, to ``<feed>_quarantine``. It returns the valid rows without deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from shopweave.concurrency import run_concurrently
from shopweave.operators.stacking import union_with_label
from shopweave.sources.csv_feeds import cast_and_validate_rows
from shopweave.sources.raw import RawInputs
from shopweave.sources.schemas import FEEDS
from shopweave.sources.scratch import frees_scratch
from shopweave.sources.store import (
    REASON_COLUMN,
    Snapshot,
    TableStore,
    get_quarantine_table_name,
)


@frees_scratch
def read_messages_csv(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the messages feed, parsing its 13 timestamp columns and t/f flags."""
    return _ingest(spark, source, location, "messages")["messages"]


@frees_scratch
def read_campaigns_csv(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the campaigns feed, parsing its nullable integers and flags and its quoted topics."""
    return _ingest(spark, source, location, "campaigns")["campaigns"]


@frees_scratch
def read_events_csv(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the shop events feed, parsing UTC-suffixed timestamps and 19-digit category ids."""
    return _ingest(spark, source, location, "events")["events"]


@frees_scratch
def read_first_purchases_csv(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the feed of clients' first purchase dates."""
    return _ingest(spark, source, location, "first_purchases")["first_purchases"]


@frees_scratch
def read_friends_csv(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest the friends feed, preserving the order of ids within each pair."""
    return _ingest(spark, source, location, "friends")["friends"]


@frees_scratch
def refused_csv_lines(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Ingest all five feeds and return the rejected lines with reasons, for correction upstream."""
    snapshot = _ingest(spark, source, location, *FEEDS)
    rejected_by_feed = {
        feed: snapshot[get_quarantine_table_name(feed)].select(
            "line_no", REASON_COLUMN, "line_text"
        )
        for feed in FEEDS
    }
    return union_with_label(rejected_by_feed, "feed")


def _ingest(
    spark: SparkSession, source: str, location: str | None, *feeds: str
) -> Snapshot:
    raw = RawInputs(spark, source)
    store = TableStore(spark, location)
    with store.update() as transaction:

        def write_feed(name: str) -> None:
            feed = FEEDS[name]
            transaction.write_checked(
                name,
                cast_and_validate_rows(raw.csv_fields(feed), feed),
                ["line_no", *feed.checked],
            )

        run_concurrently(spark, feeds, write_feed)
    return store.snapshot()
