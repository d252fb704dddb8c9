"""Tests for the data cleaning rules against hand-computed results."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from shopweave.loading.export import write_documents, write_graph
from shopweave.model import campaigns, graph, messages, people
from shopweave.model.clean import CleanData
from tests.support import (
    parse_timestamp,
    make_campaign,
    make_client_id,
    make_event,
    make_friendships,
    make_message,
    rows,
    make_uuid,
)


def read_output_lines(output_dirs: list[str]) -> list[str]:
    files = (
        file
        for output_dir in output_dirs
        for file in sorted(Path(output_dir).glob("part-*"))
    )
    return [line for file in files for line in file.read_text().splitlines()]


def test_campaign_surrogate_keys_are_assigned_before_filtering(spark, inputs):
    source = inputs(
        campaigns=[
            make_campaign(1, is_test=True),
            make_campaign(2, "bulk"),
            make_campaign(
                3, "bulk", started_at=parse_timestamp("01-01"), warmup_mode=True
            ),
            make_campaign(4, "trigger"),
            make_campaign(5, "Bulk", channel=None),
            make_campaign(6, channel="sms"),
        ]
    )
    valid_df = CleanData.read(spark, source).campaigns
    assert rows(valid_df, "campaign_pk", "id", "ab_test") == [
        (4, 5, False),
        (5, 6, False),
    ]
    assert rows(campaigns.SUBJECT.rows(valid_df), "campaign_pk") == [(4,)]


def test_duplicate_campaign_does_not_duplicate_sends(spark, inputs):
    data = CleanData.read(
        spark,
        inputs(
            campaigns=[make_campaign(), make_campaign()], messages=[make_message(1)]
        ),
    )
    assert data.campaign_sends.count() == 1
    assert rows(
        graph.build_belongs_to_edges(data.sends, data.campaigns), "campaign_pk"
    ) == [(0,), (1,)]


def test_behaviors_are_derived_from_flag_columns_matched_by_prefix(spark, inputs):
    source = inputs(
        messages=[
            make_message(1, opened=None, purchased_at=parse_timestamp("01-03")),
            make_message(2),
        ]
    )
    sends_df = CleanData.read(spark, source).sends
    assert rows(
        graph.build_behavior_edges(sends_df, keep_silent=True), "message_id", "type"
    ) == [
        (make_uuid(1), "opened"),
        (make_uuid(2), None),
    ]
    extended_df = sends_df.withColumn(
        "is_forwarded", F.col("message_id") == make_uuid(2)
    )
    assert rows(messages.message_behaviors(extended_df)) == [
        (make_uuid(1), "opened", None, None),
        (make_uuid(2), "forwarded", None, None),
    ]


def test_card_uses_first_category_code_and_product_uses_most_frequent(spark, inputs):
    codes = {1: [None, "b", "a", "b"], 2: ["b", "a", None, None], 3: [None]}
    events = [
        make_event(product_id=product_id, category_code=code)
        for product_id in codes
        for code in codes[product_id]
    ]
    data = CleanData.read(spark, inputs(events=events))
    assert rows(data.cards, "product_id", "category_code") == [
        (1, None),
        (2, "b"),
        (3, None),
    ]
    assert rows(data.products, "product_id", "category_code") == [
        (1, "b"),
        (2, "a"),
        (3, None),
    ]


def test_purchase_in_same_second_as_view_is_dropped_as_duplicate(spark, inputs):
    events = [
        make_event(time="01-09"),
        make_event(time="01-09", kind="purchase"),
        make_event(time="01-01", brand=""),
    ]
    facts_df = CleanData.read(spark, inputs(events=events)).event_facts
    assert rows(facts_df, "event_id", "product_card_pk", "event_type") == [
        (1, 1, "view"),
        (2, 2, "view"),
    ]


def test_first_purchase_merge_keeps_first_row_and_is_idempotent(spark, inputs):
    def make_first_purchase(user_id, purchase_date):
        return {
            "client_id": make_client_id(user_id),
            "first_purchase_date": purchase_date,
            "user_id": 9,
            "user_device_id": 9,
        }

    march = date(2024, 3, 1)
    january = date(2024, 1, 1)
    purchases = [
        make_first_purchase(1, march),
        make_first_purchase(1, january),
        make_first_purchase(3, None),
        make_first_purchase(3, january),
    ]
    data = CleanData.read(
        spark,
        inputs(
            messages=[make_message(1, 1), make_message(2, 2)], first_purchases=purchases
        ),
    )
    expected = [
        (make_client_id(1), 1, 1, march, "both"),
        (make_client_id(2), 2, 1, None, "messages"),
        (make_client_id(3), 9, 9, None, "first_purchases"),
    ]
    assert rows(data.clients) == expected
    assert (
        rows(people.merge_first_purchases(data.clients, data.raw.first_purchases))
        == expected
    )


def test_exported_documents_nest_children_and_omit_nulls(spark, inputs):
    source = inputs(
        messages=[
            make_message(
                1,
                purchased=parse_timestamp("01-03"),
                blocked=None,
                opened=parse_timestamp("01-04"),
                clicked=parse_timestamp("01-04"),
            ),
            make_message(2),
        ],
        campaigns=[
            make_campaign(1, "trigger", position=2),
            make_campaign(2, channel="sms"),
        ],
        friends=make_friendships((2, 1)),
    )
    export = write_documents(
        CleanData.read(spark, source), None, only=["users", "messages", "campaigns"]
    )
    documents = {
        name: [
            json.loads(line) for line in sorted(read_output_lines(export.paths(name)))
        ]
        for name in export
    }

    assert documents["users"] == [
        {
            "user_id": 1,
            "devices": [{"client_id": make_client_id(1), "user_device_id": 1}],
        },
        {"user_id": 2, "devices": []},
    ]
    assert documents["campaigns"] == [
        make_campaign(
            1, "trigger", subject_details={}, trigger_details={"position": 2}
        ),
        make_campaign(2, channel="sms"),
    ]
    with_behaviors, without_behaviors = documents["messages"]
    assert [behavior["type"] for behavior in with_behaviors["behaviors"]] == [
        "purchased",
        "clicked",
        "opened",
        "blocked",
    ]
    assert (without_behaviors["behaviors"], without_behaviors["sent_at"]) == (
        [],
        "2024-01-02T00:00:00.000000",
    )


def test_graph_files_include_import_headers(spark, inputs):
    data = CleanData.read(spark, inputs(messages=[make_message(1)]))
    export = write_graph(data, None, only=["client", "OWNS"])
    assert read_output_lines(export.paths("client")) == [
        "client_id:ID(client),:LABEL,first_purchase_date",
        f"{make_client_id(1)},client,",
    ]
    assert read_output_lines(export.paths("OWNS")) == [
        "user_id:START_ID(user),client_id:END_ID(client),:TYPE",
        f"1,{make_client_id(1)},OWNS",
    ]
