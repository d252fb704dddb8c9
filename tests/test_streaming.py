"""Test that streaming jobs match batch results regardless of arrival order, restarts or crashes."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopweave.operators.merging import MergeRule
from shopweave.plans import season, streams
from shopweave.plans.sql import build_query
from shopweave.plans.stored import run_sql
from shopweave.sources.store import TableStore
from shopweave.streaming.merged_table import MergedTable
from tests import awkward
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    make_event,
    make_message,
    rows,
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Write half of a feed's shuffled edge-case rows to its input directory and return the path."""
    tables = awkward.tables(seed=7)

    def write_half(feed: str, half: int) -> str:
        records = [row | {"line_no": 3 * i + 2} for i, row in enumerate(tables[feed])]
        random.Random(8).shuffle(records)
        write_table(tmp_path / feed / f"{half}.parquet", feed, records[half::2])
        return str(tmp_path / feed)

    return write_half


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "stored")


def assert_reads_by_name(df, location: str, table_name: str) -> None:
    """Assert that an uncompacted table returns current rows by name but rejects access by path."""
    snapshot = TableStore(df.sparkSession, location).snapshot()
    assert rows(
        run_sql(df.sparkSession, location, f"SELECT * FROM {table_name}")
    ) == rows(df)
    assert snapshot.row_count(table_name) == df.count()
    with pytest.raises(ValueError, match="compact"):
        snapshot.paths(table_name)


def test_event_deduplication_keeps_lowest_line_no_regardless_of_arrival_order(
    spark, deliver, location, awkward_dir
):
    for half in (0, 1):
        result_df = streams.follow_events(spark, deliver("events", half), location)
    assert_reads_by_name(result_df, location, "events")
    assert_matches_sql(
        result_df,
        f"SELECT * EXCLUDE (product_pk) FROM ({build_query('shop_events')})",
        awkward_dir,
    )
    assert rows(streams.compact_followed_tables(spark, location)) == [
        ("events", result_df.count())
    ]


def test_stale_message_state_does_not_overwrite_latest(
    spark, deliver, location, awkward_dir
):
    for half in (0, 1):
        result_df = streams.follow_message_states(
            spark, deliver("messages", half), location
        )
    assert_reads_by_name(result_df, location, "message_states")
    expected_sql = f"""SELECT DISTINCT ON (message_id) * FROM ({build_query("repaired_messages")})
                 ORDER BY updated_at DESC, line_no DESC"""
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_engagement_deduplicates_clients_across_batches(
    spark, deliver, location, awkward_dir
):
    for half in (0, 1):
        input_dir = deliver("messages", half)
        result_df = streams.follow_engagement(
            spark, input_dir, awkward_dir, location, as_of=season.SEASON_END
        )
    assert_reads_by_name(result_df, location, "daily_engagement")
    expected_sql = f"""
        SELECT campaign_id, campaign_type, interaction_time::DATE AS activity_date,
               interaction_type, count(DISTINCT client_id) AS active_clients
        FROM ({build_query("credited_behaviors")})
        WHERE interaction_type IN ('opened', 'clicked', 'purchased') GROUP BY ALL"""
    assert_matches_sql(result_df, expected_sql, awkward_dir)


@pytest.mark.parametrize("committed", [False, True])
def test_sessions_recover_from_crash_before_or_after_commit(
    spark, deliver, location, awkward_dir, monkeypatch, committed
):
    original_commit = TableStore._commit

    def simulate_crash(store, draft):
        if committed:
            original_commit(store, draft)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "_commit", simulate_crash)
        streams.follow_sessions(spark, deliver("events", 0), location)
    result_df = streams.follow_sessions(spark, deliver("events", 1), location)
    assert_reads_by_name(result_df, location, "sessions")
    expected_sql = """
        SELECT user_id, user_session,
               min(event_time) AS first_event_at, max(event_time) AS last_event_at,
               count(DISTINCT product_id) FILTER (event_type = 'view') AS products_viewed,
               count(DISTINCT product_id) FILTER (event_type = 'cart') AS products_carted,
               count(DISTINCT product_id) FILTER (event_type = 'purchase') AS products_purchased
        FROM raw_events WHERE user_session IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_message_purchase_join_is_independent_of_arrival_order(
    spark, tmp_path, location
):
    rng = random.Random(9)

    def sample_timestamp():
        return parse_timestamp("01-01") + timedelta(
            days=rng.randrange(25), microseconds=rng.choice([0, 0, 1])
        )

    users = [0, 0, 0, *range(6)]
    messages = [
        make_message(
            i, rng.choice(users), campaign_id=i % 12, sent_at=sample_timestamp()
        )
        for i in range(90)
    ]
    events = [
        make_event(
            rng.choice(users),
            i % 2,
            kind=rng.choice(["view", "purchase"]),
            event_time=sample_timestamp(),
        )
        for i in range(400)
    ]
    input_dirs = [str(tmp_path / "messages"), str(tmp_path / "events")]
    for half in (0, 1):
        write_table(
            tmp_path / "messages" / f"{half}.parquet",
            "messages",
            messages[half * 40 :][:50],
        )
        write_table(
            tmp_path / "events" / f"{half}.parquet",
            "events",
            events[half * 150 :][:250],
        )
        totals_df = streams.follow_purchases_after_messages(
            spark, *input_dirs, location, window_days=5
        )

    purchases_by_campaign = defaultdict(set)
    for message in messages:
        for event in events:
            delay = event["event_time"] - message["sent_at"]
            if (event["user_id"], event["event_type"]) == (
                message["user_id"],
                "purchase",
            ) and timedelta(0) < delay <= timedelta(days=5):
                purchases_by_campaign[message["campaign_id"]].add(
                    (event["user_id"], event["product_id"], event["event_time"])
                )
    expected = [
        (
            campaign_id,
            "transactional",
            len(purchases),
            len({user for user, *_ in purchases}),
        )
        for campaign_id, purchases in purchases_by_campaign.items()
    ]
    assert rows(totals_df) == sorted(expected)
    totals_sql = """SELECT campaign_id, message_type, sum(purchases), count(DISTINCT user_id)
                 FROM matches GROUP BY ALL"""
    assert rows(run_sql(spark, location, totals_sql)) == sorted(expected)
    with pytest.raises(ValueError, match="another window"):
        streams.follow_purchases_after_messages(
            spark, *input_dirs, location, window_days=6
        )


def test_merged_table_compaction_preserves_rows(spark):
    table = MergedTable("totals", MergeRule(["id"], combined={"total": "sum"}))
    store = TableStore(spark)
    for batch_id in range(6):
        with store.update() as draft:
            table.upsert(
                draft, spark.range(batch_id, batch_id + 2).withColumn("total", F.lit(1))
            )
    expected = [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2), (5, 2), (6, 1)]
    assert len(store.snapshot().tables["totals"].segments) == 2
    assert rows(store.snapshot()["totals"]) == expected

    with store.update() as draft:
        table.compact(draft)
    assert rows(spark.read.parquet(*store.snapshot().paths("totals"))) == expected
