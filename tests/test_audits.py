"""Tests for the data quality audits that report violating rows by key."""

import json

from shopweave.plans import quality
from tests.support import make_campaign, make_event, make_message, rows, make_uuid


def test_missing_values_are_reported_with_row_key(spark, inputs):
    source = inputs(
        campaigns=[make_campaign(channel="sms")],
        messages=[make_message(1, opened=None)],
        events=[
            make_event(brand="", price=None),
            make_event(brand=""),
            make_event(2, brand="", user_session=""),
        ],
    )
    (table, column, event_key), behavior_row = rows(
        quality.missing_value_rows(spark, source)
    )
    assert (table, column, json.loads(event_key)["user_id"]) == ("events", "price", 1)
    assert behavior_row[:2] == ("message_behaviors", "happened_first_time")
    assert json.loads(behavior_row[2]) == {"message_id": make_uuid(1), "type": "opened"}


def test_orphan_audit_reports_test_campaign_template_but_not_sends(spark, inputs):
    source = inputs(
        campaigns=[make_campaign(1), make_campaign(2, is_test=True)],
        messages=[make_message(1), make_message(2, campaign_id=2)],
    )
    assert rows(quality.orphan_rows(spark, source)) == [
        ("messages", "campaign_id", "campaigns", '{"id":2}')
    ]


def test_each_model_reports_its_declared_constraints(spark, inputs):
    source = inputs(
        campaigns=[
            make_campaign(1, "promo", channel="sms"),
            *[make_campaign(2, channel="sms")] * 3,
        ],
        messages=[
            make_message(1, message_id="cut-short"),
            make_message(2),
            make_message(2),
        ],
        events=[make_event(price=None)],
    )
    report = rows(quality.audit_model_rules(spark, source))
    assert sum(rule.startswith("unique") for _, _, rule, _ in report) == 13 + 5 + 6 + 5
    assert [row for row in report if row[-1]] == [
        ("document", "campaigns", "unique id, campaign_type", 2),
        ("document", "events", "required price", 1),
        ("graph", "product", "required brand", 1),
        ("relational", "campaigns", "allowed campaign_type", 1),
        ("relational", "campaigns", "unique id, campaign_type", 2),
        ("relational", "events", "required price", 1),
        ("relational", "message_sent", "uuid message_id", 1),
    ]
