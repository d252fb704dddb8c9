"""Incrementally load batches of shop events into the stored cards and events tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.products import (
    CARD_KEY,
    distinct_events,
    event_facts,
    with_card_key,
)
from shopweave.operators.joins import join_null_safe
from shopweave.operators.ordered import assign_keys_by_position
from shopweave.sources.store import Snapshot, TableStore

CARDS = "cards"
EVENTS = "events"


def merge_events(store: TableStore, batch_df: DataFrame) -> Snapshot:
    """Append the cards and events from a raw batch that are not already stored.

    Existing surrogate keys never change; new keys continue the sequence. Only new rows are written,
    and both tables change in one commit, so replaying a batch is idempotent, even after an
    interrupted run. The first batch loaded into an empty store creates the tables.
    """
    with store.update() as draft:

        def get_next_key(name: str) -> int:
            return draft.row_count(name) + 1 if name in draft else 1

        def append_rows(name: str, df: DataFrame) -> None:
            if name not in draft or not df.isEmpty():
                draft.append(name, df)

        cards = batch_df.groupBy(*CARD_KEY).agg(F.min("line_no").alias("line_no"))
        if CARDS in draft:
            cards = join_null_safe(
                cards, draft[CARDS].select(*CARD_KEY), CARD_KEY, "left_anti"
            )
        append_rows(
            CARDS,
            assign_keys_by_position(cards, "product_card_pk", get_next_key(CARDS)).drop(
                "line_no"
            ),
        )

        events = with_card_key(distinct_events(batch_df), draft[CARDS])
        if EVENTS in draft:
            existing_events = _filter_to_batch_time_range(draft[EVENTS], batch_df)
            events = events.join(
                existing_events,
                ["product_card_pk", "user_id", "event_time"],
                "left_anti",
            )
        append_rows(EVENTS, event_facts(events, get_next_key(EVENTS)))
    return store.snapshot()


def build_growth_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each card in ``after``, whether it is new, and its event count in both snapshots."""
    event_counts = (
        after[EVENTS]
        .groupBy("product_card_pk")
        .agg(
            F.count_if(F.col("event_id") <= before.row_count(EVENTS)).alias(
                "events_before"
            ),
            F.count("*").alias("events_after"),
        )
    )
    cards = after[CARDS].withColumn(
        "added", F.col("product_card_pk") > before.row_count(CARDS)
    )
    return cards.join(event_counts, "product_card_pk")


def _filter_to_batch_time_range(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the stored events within the batch's time range. The scan skips files outside it."""
    time_range = batch_df.selectExpr(
        "string(min(event_time))", "string(max(event_time))"
    ).first()
    start, end = (F.lit(bound).cast("timestamp_ntz") for bound in time_range)
    return stored_df.filter(F.col("event_time").between(start, end))
