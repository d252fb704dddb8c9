"""Streaming upserts into deduplicated tables of shop events and message states."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopweave.model.messages import repair_message_ids
from shopweave.model.products import EVENT_KEY
from shopweave.operators.merging import MergeRule
from shopweave.sources.store import TableStore
from shopweave.streaming.batches import apply_batches
from shopweave.streaming.merged_table import MergedTable

EVENTS = MergedTable("events", MergeRule(EVENT_KEY, first_by={"line_no": "asc"}))
MESSAGE_STATES = MergedTable(
    "message_states",
    MergeRule(["message_id"], first_by={"updated_at": "desc", "line_no": "desc"}),
)


def ingest_events(
    events: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``EVENTS``, keeping the lowest ``line_no`` per event key in any arrival order."""
    return apply_batches(events, store, EVENTS.upsert, trigger_interval)


def upsert_messages(
    messages: DataFrame, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``MESSAGE_STATES``. A late-arriving older state never overwrites a newer one."""
    return apply_batches(
        repair_message_ids(messages), store, MESSAGE_STATES.upsert, trigger_interval
    )
