"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from shopweave.plans import campaigns, recommendations
from shopweave.plans.sql import build_query
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["sample", "awkward"])
def source(request, data_dir, awkward_dir):
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_dir


def test_approx_reach_is_within_tolerance_at_every_rollup_level(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT message_type, campaign_id, count(*), count(DISTINCT client_id)
           FROM raw_messages GROUP BY ROLLUP (message_type, campaign_id)"""
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    for level, message_type, campaign_id, row_count, reach in rows(
        campaigns.approx_campaign_reach(spark, source)
    ):
        exact_row_count, exact_reach = expected.pop((message_type, campaign_id))
        assert (
            level
            == ["campaign", "type", "all"][(message_type, campaign_id).count(None)]
        )
        assert row_count == exact_row_count
        assert reach == pytest.approx(exact_reach, rel=0.03, abs=1)
    assert not expected


def test_approx_reach_returns_no_rows_for_empty_input(spark, inputs):
    assert rows(campaigns.approx_campaign_reach(spark, inputs())) == []


def test_delay_quantiles_are_observed_values_within_rank_error(spark, source):
    exact = connect_duckdb(source).sql(
        f"""SELECT channel, type, list_sort(list(date_sub('second', sent_at, happened_first_time)))
            FROM ({build_query("sends")}) JOIN ({build_query("row_behaviors")}) USING (line_no)
            WHERE type IN ('opened', 'clicked', 'purchased') AND happened_first_time >= sent_at
            GROUP BY ALL"""
    )
    expected = {
        (channel, behavior): delays for channel, behavior, delays in exact.fetchall()
    }
    for channel, behavior, count, *estimates in rows(
        campaigns.approx_response_delays(spark, source)
    ):
        delays = expected.pop((channel, behavior))
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(delays, estimate) + 1, bisect_right(delays, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )
    assert not expected


def test_approx_popular_products_includes_frequent_and_excludes_rare(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT event_type, product_id, count(*), sum(count(*)) OVER (PARTITION BY event_type)
           FROM raw_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2"""
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    for event_type, product_id, event_type_total, estimate in rows(
        recommendations.approx_popular_products(spark, source)
    ):
        count, total = expected.pop((event_type, product_id))
        assert event_type_total == total
        assert count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total
    assert all(count < 0.005 * total for count, total in expected.values())
