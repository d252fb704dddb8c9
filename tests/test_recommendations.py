"""Single-user recommendation tests. All-user results are checked against SQL elsewhere."""

import pytest

from shopweave.plans import recommendations
from shopweave.plans.sql import build_query
from tests.support import (
    assert_matches_sql,
    make_event,
    make_friendships,
    rows,
    make_uuid,
)


@pytest.mark.parametrize(
    "job",
    [
        recommendations.friend_purchase_recommendations,
        recommendations.friend_interest_recommendations,
        recommendations.user_view_counts,
    ],
)
def test_single_user_result_matches_filtered_full_result(spark, awkward_dir, job):
    expected_sql = f"SELECT * FROM ({build_query(job.__name__)}) WHERE user_id = 123"
    assert_matches_sql(job(spark, awkward_dir, user_id=123), expected_sql, awkward_dir)


def test_friend_with_lower_id_requires_symmetric_friendships(spark, inputs):
    source = inputs(
        events=[make_event(1, kind="purchase", brand="acme")],
        friends=make_friendships((2, 1)),
    )
    assert rows(recommendations.friend_purchase_recommendations(spark, source, 2)) == []
    assert rows(
        recommendations.friend_purchase_recommendations(
            spark, source, 2, both_ways=True
        )
    ) == [(2, 1, 1, "acme", 1)]
    assert rows(recommendations.friend_interest_scores(spark, source)) == [(2, 1, 1)]
    results = recommendations.generate_recommendations(spark, source, 2)
    assert {name: rows(df) for name, df in results.items()} == {
        "friends": [],
        "views": [],
        "friend_interest": [(2, 1, 1)],
    }


def test_session_views_are_sorted_by_view_count_descending(spark, inputs):
    events = [
        make_event(1, 5),
        make_event(1, 6, brand="b"),
        make_event(1, 6, brand="a"),
        make_event(1, 7, user_session="other"),
    ]
    views_df = recommendations.session_views(
        spark, inputs(events=events), 1, make_uuid(1)
    )
    assert views_df.select("product_id", "brand", "views").collect() == [
        (6, "a", 2),
        (5, None, 1),
    ]


def test_unknown_user_returns_no_rows(spark, awkward_dir):
    assert (
        rows(recommendations.user_recommendation_report(spark, awkward_dir, user_id=-1))
        == []
    )


def test_products_bought_together_does_not_truncate_large_baskets(spark, inputs):
    baskets = {1: range(400), 2: [7, 390, 390], 3: [7, 390, 395]}
    purchases = [
        make_event(user, product, f"01-{i % 9 + 1:02}", "purchase")
        for user, products in baskets.items()
        for i, product in enumerate(products)
    ]
    result_df = recommendations.products_bought_together(
        spark, inputs(events=purchases), k=3
    )
    assert result_df.count() == 400 * 3
    assert rows(result_df.filter("product_id = 7")) == [
        (7, 1, 390, 3, 3, 3),
        (7, 2, 395, 2, 3, 2),
        (7, 3, 0, 1, 3, 1),
    ]
