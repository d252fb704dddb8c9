"""Test audits and profiles against hand-computed results for a small batch with synthetic errors."""

import pytest

from shopweave.plans import cleaning, quality
from tests.support import (
    parse_timestamp,
    make_campaign,
    make_client_id,
    make_event,
    make_friendships,
    make_message,
    rows,
    write_inputs,
)

LONG_CHANNEL = "é" * 49
MISHYPHENATED_UUID_ONE = "0" * 19 + "-" + "0" * 12 + "1"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the input tables. Rows in each table have line numbers 2, 5, 8 and so on."""
    return write_inputs(
        tmp_path_factory.mktemp("delivery"),
        campaigns=[
            make_campaign(1, topic="sale", subject_length=9, total_count=5),
            make_campaign(
                1,
                "bulk",
                channel=None,
                started_at=parse_timestamp("01-01"),
                subject_length=4,
            ),
            make_campaign(2, "Bulk", is_test=True),
        ],
        messages=[
            make_message(
                1,
                platform="ios",
                opened=parse_timestamp("01-03"),
                clicked=None,
                category="c",
            ),
            make_message(1, message_id=MISHYPHENATED_UUID_ONE, platform="Web"),
            make_message(
                2, 2, client_id=make_client_id(1), message_id="short", campaign_id=9
            ),
            make_message(3, 3, client_id=77, channel=LONG_CHANNEL),
        ],
        events=[
            make_event(1, category_code="b"),
            make_event(1, kind="cart", category_code="a"),
            make_event(
                4, brand="acme", category_code="a", user_session="kiosk", price=None
            ),
        ],
        first_purchases=[
            {"client_id": make_client_id(5), "user_id": 5, "user_device_id": 1}
        ]
        * 2,
        friends=make_friendships((1, 2), (2, 1), (3, 3)),
    )


def test_stage_row_counts(spark, source):
    assert rows(cleaning.stage_row_counts(spark, source)) == [
        ("campaigns", 3, 1, 2),
        ("events", 3, 1, 2),
        ("first_purchases", 2, 1, 1),
        ("friends", 3, 1, 2),
        ("messages", 4, 1, 3),
    ]


def test_reports_duplicate_keys(spark, source):
    rules = ["campaign_id", "client", "event", "friendship", "message"]
    assert rows(quality.audit_unique_keys(spark, source)) == [
        (rule, 2, 5, 2) for rule in rules
    ]


def test_reports_missing_required_values(spark, source):
    actual = rows(quality.audit_required_values(spark, source))
    assert len(actual) == 17
    assert {row[2:] for row in actual if row[1].startswith("subject_with_")} == {(2, 2)}
    assert [
        row for row in actual if row[3] and not row[1].startswith("subject_with_")
    ] == [
        ("campaign_bulks", "total_count", 1, 1),
        ("campaigns", "channel", 2, 1),
        ("events", "price", 2, 1),
        ("message_behaviors", "happened_first_time", 2, 1),
        ("product_nodes", "brand", 2, 1),
    ]


def test_reports_orphans_and_unreferenced_parents(spark, source):
    assert rows(quality.audit_foreign_keys(spark, source)) == [
        ("campaign_bulks", "campaign_pk", "campaigns", 1, 0, 1),
        ("campaign_subjects", "campaign_pk", "campaigns", 2, 0, 0),
        ("campaign_triggers", "campaign_pk", "campaigns", 0, 0, 2),
        ("events", "product_card_pk", "product_cards", 2, 0, 0),
        ("events", "user_id", "users", 2, 0, 3),
        ("friends", "friend1", "users", 2, 0, 3),
        ("friends", "friend2", "users", 2, 0, 3),
        ("message_behaviors", "message_id", "message_sent", 2, 0, 2),
        ("message_sent", "client_id", "clients", 3, 0, 1),
        ("message_sent", "id", "messages", 3, 0, 0),
        ("messages", "campaign_id", "campaigns", 3, 1, 1),
        ("product_cards", "product_pk", "products", 2, 0, 0),
    ]


def test_reports_invalid_values(spark, source):
    assert rows(quality.audit_values_and_formats(spark, source)) == [
        ("campaign_type_allowed", 8, "Bulk"),
        ("message_channel_length", 11, LONG_CHANNEL),
        ("message_id_uuid", 8, "short"),
        ("user_session_uuid", 8, "kiosk"),
    ]


def test_reports_clients_with_inconsistent_owners(spark, source):
    report_df = quality.audit_client_owners(spark, source)
    assert rows(report_df) == [(77, 3, None, 1), (make_client_id(1), 1, 1, 2)]


def test_reports_first_category_code_differing_from_most_frequent(spark, source):
    report_df = quality.reconcile_product_codes(spark, source).drop("category_id")
    assert rows(report_df) == [(1, 1, None, "b", "a")]


def test_reports_messages_with_multiple_behaviors(spark, source):
    report_df = quality.multi_behavior_messages(spark, source).drop("message_id")
    assert rows(report_df) == [(2, 2, "clicked,opened")]


def test_reports_inconsistent_client_attributes(spark, source):
    report_df = quality.inconsistent_client_attributes(spark, source)
    assert rows(report_df) == [(make_client_id(1), "platform", 2, "Web", "ios")]


def test_raw_profile_report(spark, source):
    assert rows(quality.raw_profile_report(spark, source)) == [
        ("campaign_type", "Bulk", 1),
        ("campaign_type", "bulk", 1),
        ("campaign_type", "transactional", 1),
        ("campaign_type_with_topic", "transactional", 1),
        ("category_filled", "all", 1),
        ("channel", "email", 2),
        ("channel_with_subject", "email", 1),
        ("channel_with_subject", None, 1),
        ("channel_with_topic", "email", 1),
        ("finished_at_not_bulk", "all", 0),
        ("is_test_transactional", "all", 0),
        ("mixed_email_provider", "all", 0),
        ("mixed_platform", "all", 1),
        ("mixed_stream", "all", 0),
        ("multi_behavior", "all", 1),
        ("position_not_trigger", "all", 0),
        ("subject_length_multichannel", "all", 0),
        ("total_count_not_bulk", "all", 1),
    ]
