"""Tests for campaign analysis against hand-computed results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from shopweave.plans import campaigns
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

A, B, C, D = range(500_000_001, 500_000_005)
BULK_MESSAGE_FIELDS = {"campaign_id": 1, "message_type": "bulk"}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write inputs with all messages sent on 2 January and a bulk campaign ending on 10 January."""
    return write_inputs(
        tmp_path_factory.mktemp("campaigns"),
        campaigns=[
            make_campaign(
                1,
                "bulk",
                started_at=parse_timestamp("01-01"),
                finished_at=parse_timestamp("01-10"),
            ),
            make_campaign(1, "trigger", position=1),
            make_campaign(2),
        ],
        messages=[
            make_message(
                1,
                A,
                **BULK_MESSAGE_FIELDS,
                opened=parse_timestamp("01-03"),
                purchased=parse_timestamp("01-04"),
            ),
            make_message(2, A, device=2, **BULK_MESSAGE_FIELDS),
            make_message(
                3, B, **BULK_MESSAGE_FIELDS, purchased=parse_timestamp("01-10")
            ),
            make_message(
                4,
                C,
                **BULK_MESSAGE_FIELDS,
                clicked=parse_timestamp("01-11"),
                purchased=parse_timestamp("01-11"),
            ),
            make_message(5, B, message_type="trigger"),
            make_message(6, C, campaign_id=2, purchased=parse_timestamp("02-01")),
            make_message(
                7,
                D,
                campaign_id=2,
                opened=parse_timestamp("01-01"),
                purchased=parse_timestamp("02-01 00:00:01"),
            ),
        ],
        friends=make_friendships((B, A), (A, B), (B, C)),
        events=[
            make_event(A, 1, "01-02", "purchase"),
            make_event(C, 1, "01-02 00:00:01", "purchase"),
            make_event(C, 1, "02-01", "purchase", price=None),
            make_event(C, 2, "02-01 00:00:01", "purchase"),
        ],
    )


def test_effectiveness_shares_activity_across_campaign_types_with_same_id(
    spark, source
):
    assert campaigns.campaign_effectiveness(spark, source).collect() == [
        (1, "trigger", 1, 0, 1, 1, 100.0),
        (1, "bulk", 4, 1, 2, 1, 50.0),
        (2, "transactional", 2, 0, 1, 0, 50.0),
    ]


def test_scorecard_aggregates_campaign_types_separately(spark, source):
    assert rows(campaigns.campaign_scorecard(spark, source)) == [
        (1, "bulk", 4, 1, 2, 1, 50.0),
        (1, "trigger", 1, 0, 0, 0, 0.0),
        (2, "transactional", 2, 0, 1, 0, 50.0),
    ]


def test_attribution_window_and_top_k_are_configurable(spark, source):
    assert rows(
        campaigns.campaign_effectiveness(spark, source, window_days=2, k=1)
    ) == [(1, "bulk", 4, 1, 1, 0, 25.0)]


def test_unfinished_campaign_window_ends_at_as_of_time(spark, inputs):
    source = inputs(
        campaigns=[make_campaign(1, "bulk", started_at=parse_timestamp("01-01"))],
        messages=[
            make_message(
                1, A, **BULK_MESSAGE_FIELDS, purchased=parse_timestamp("01-05")
            ),
            make_message(
                2, B, **BULK_MESSAGE_FIELDS, purchased=parse_timestamp("01-06")
            ),
        ],
    )
    assert rows(campaigns.purchasing_users(spark, source, as_of="2024-01-05")) == [
        (A, 1, "bulk")
    ]


def test_unfinished_campaign_window_ends_at_current_time_by_default(spark, inputs):
    now = datetime.now(UTC).replace(tzinfo=None)
    hour = timedelta(hours=1)
    source = inputs(
        campaigns=[make_campaign(1, "bulk", started_at=parse_timestamp("01-01"))],
        messages=[
            make_message(
                1,
                A,
                **BULK_MESSAGE_FIELDS,
                sent_at=now - 2 * hour,
                purchased=now - hour,
            ),
            make_message(
                2,
                B,
                **BULK_MESSAGE_FIELDS,
                sent_at=now - 2 * hour,
                purchased=now + hour,
            ),
        ],
    )
    assert rows(campaigns.purchasing_users(spark, source)) == [(A, 1, "bulk")]


def test_cohorts_ignore_attribution_window_and_count_unengaged_users_once(
    spark, source
):
    assert rows(campaigns.social_purchase_cohorts(spark, source)) == [
        (1, "bulk", 3, 3, 2, 3, 1, 100.0)
    ]


def test_post_message_purchases_are_strictly_after_send(spark, source, spread_out):
    assert rows(campaigns.post_message_purchases(spark, source)) == [
        (1, C, 2),
        (2, C, 2),
    ]


def test_attribution_breaks_ties_by_first_exported_send(spark, source, spread_out):
    assert rows(campaigns.last_message_attribution(spark, source)) == [
        (1, "bulk", 2, 1, 1.5),
        (None, None, 2, 2, 3.0),
    ]


def test_analyze_campaigns_returns_separate_results(spark, source):
    results = campaigns.analyze_campaigns(spark, source, campaign_id=2)
    assert list(results) == ["effectiveness", "product_purchases", "post_message"]
    assert rows(results["product_purchases"]) == [(1, 3), (2, 1)]
    assert rows(results["post_message"]) == [(2, C, 2)]


def test_friend_purchases_reports_larger_user_id_of_pair(spark, source):
    assert rows(campaigns.friend_purchases(spark, source)) == [(B, 1, "bulk")]


def test_friend_buyer_lift_splits_recipients_by_friend_purchase(spark, inputs):
    """A purchases in more campaigns (three) than their friend B receives. C has only a self-loop."""
    purchase_fields = {"purchased": parse_timestamp("01-03")}
    source = inputs(
        campaigns=[make_campaign(campaign_id) for campaign_id in (1, 2, 3)],
        messages=[
            *(
                make_message(campaign_id, A, campaign_id=campaign_id, **purchase_fields)
                for campaign_id in (1, 2, 3)
            ),
            make_message(4, B),
            make_message(5, C, **purchase_fields),
            make_message(6, D, campaign_id=2, **purchase_fields),
        ],
        friends=make_friendships((A, B), (C, C), (D, A)),
    )
    assert rows(campaigns.friend_buyer_lift(spark, source).drop("campaign_type")) == [
        (1, False, 2, 2, 100.0),
        (1, True, 1, 0, 0.0),
        (2, True, 2, 2, 100.0),
        (3, False, 1, 1, 100.0),
    ]


def test_send_is_counted_for_each_non_null_subject_feature(spark, inputs):
    source = inputs(
        campaigns=[
            make_campaign(
                1, channel=None, subject_with_emoji=True, subject_with_discount=False
            ),
            make_campaign(2, channel="sms", subject_with_emoji=True),
        ],
        messages=[
            make_message(1, opened=None, purchased=parse_timestamp("12-31")),
            make_message(1, clicked=parse_timestamp("01-03")),
            make_message(2, opened=parse_timestamp("01-03")),
            make_message(3, campaign_id=2),
        ],
    )
    assert rows(campaigns.subject_line_response(spark, source)) == [
        ("email", "discount", False, 2, 100.0, 0.0, 50.0),
        ("email", "emoji", True, 2, 100.0, 0.0, 50.0),
    ]


def test_weeks_start_on_monday_and_send_with_multiple_issues_counts_once(spark, inputs):
    sends = [
        make_message(
            1, sent_at=parse_timestamp("01-07 23:59:59"), blocked=None, complained=None
        ),
        make_message(2, sent_at=parse_timestamp("01-01")),
        make_message(
            3,
            sent_at=parse_timestamp("01-08"),
            email_provider="post",
            hard_bounced=None,
        ),
    ]
    assert rows(campaigns.delivery_health(spark, inputs(messages=sends))) == [
        (date(2024, 1, 1), "email", None, 2, 1, 0, 0, 1, 1, 0, 50.0),
        (date(2024, 1, 8), "email", "post", 1, 1, 1, 0, 0, 0, 0, 100.0),
    ]


def test_conversion_window_includes_contact_day_through_day_30(spark, inputs):
    """All users are messaged on 2 January. Only each client's first purchase-date row is used."""
    purchase_dates = [
        (1, "01-01"),
        (2, "01-02"),
        (3, "02-01"),
        (4, "02-02"),
        (4, "01-03"),
    ]
    first_purchases = [
        {
            "client_id": make_client_id(user_id),
            "user_id": user_id,
            "first_purchase_date": parse_timestamp(day).date(),
        }
        for user_id, day in purchase_dates
    ]
    sends = [
        make_message(user_id, user_id, sent_at=parse_timestamp("01-02 18:00:00"))
        for user_id in range(1, 6)
    ]
    source = inputs(
        campaigns=[make_campaign()], messages=sends, first_purchases=first_purchases
    )
    result_df = campaigns.first_purchase_conversion(spark, source)
    assert rows(result_df) == [(1, "transactional", 5, 4, 2, 50.0)]


def test_lift_against_holdout_group(spark, inputs):
    """Users 1 to 3 order within the inclusive window; user 4 orders a second outside each bound."""
    assignments = [
        (1, 1, False),
        (1, 2, False),
        (1, 3, True),
        (1, 4, True),
        (1, 1, True),
        (2, 4, False),
    ]
    orders = {
        "04-01": 1,
        "05-01": 2,
        "04-20": 3,
        "03-31 23:59:59": 4,
        "05-01 00:00:01": 4,
    }
    source = inputs(
        trial_audiences=[
            {
                "campaign_id": campaign_id,
                "user_id": user_id,
                "assigned_at": parse_timestamp("04-01"),
                "held_out": held_out,
            }
            for campaign_id, user_id, held_out in assignments
        ],
        trial_orders=[
            {"user_id": user_id, "ordered_at": parse_timestamp(time)}
            for time, user_id in orders.items()
        ],
    )
    assert rows(campaigns.campaign_holdout_lift(spark, source)) == [
        (1, 2, 2, 2, 1, 50.0, pytest.approx(196 * 0.125**0.5), 1.0),
        (2, 1, 0, 0, 0, None, None, None),
    ]
