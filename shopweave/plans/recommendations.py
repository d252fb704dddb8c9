"""Recommendation jobs that run directly on raw inputs, for all users or a single user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.analytics import baskets, recommendations, sketches
from shopweave.model.clean import CleanData
from shopweave.model.documents import rename_card_key_to_product_pk
from shopweave.model.people import build_friend_edges
from shopweave.operators.stacking import union_with_label
from shopweave.plans.defaults import TOP_K, USER_ID
from shopweave.sources.raw import RawInputs


def friend_purchase_recommendations(
    spark: SparkSession,
    source: str,
    user_id: int | None = None,
    k: int = TOP_K,
    both_ways: bool = False,
) -> DataFrame:
    """Return the product cards that a user's friends purchased most often.

    Unless ``both_ways`` is set, friendship edges are followed only in their stored direction,
    where ``user_id <= friend_id``.
    """
    data = CleanData.read(spark, source)
    friend_edges = build_friend_edges(data.friends, both_ways)
    return recommendations.friend_purchase_recommendations(
        data.events, data.cards, friend_edges, k, user_id
    )


def friend_interest_recommendations(
    spark: SparkSession, source: str, user_id: int | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the products that a user's friends interacted with most, across all event types."""
    data = CleanData.read(spark, source)
    events = rename_card_key_to_product_pk(data.events)
    products = rename_card_key_to_product_pk(data.cards)
    return recommendations.friend_interest_recommendations(
        events, products, build_friend_edges(data.friends), k, user_id
    )


def friend_interest_scores(
    spark: SparkSession, source: str, user_id: int | None = None
) -> DataFrame:
    """Score every product that a user's friends interacted with, without a top-k limit."""
    data = CleanData.read(spark, source)
    return recommendations.friend_scores(
        rename_card_key_to_product_pk(data.events),
        build_friend_edges(data.friends),
        user_id,
    )


def session_views(
    spark: SparkSession,
    source: str,
    user_id: int | None = None,
    user_session: str | None = None,
) -> DataFrame:
    """Count views per session and product, for in-session recommendations."""
    return recommendations.session_views(
        CleanData.read(spark, source).distinct_events, user_id, user_session
    )


def user_view_counts(
    spark: SparkSession, source: str, user_id: int | None = None
) -> DataFrame:
    """Count views per user and product."""
    return recommendations.user_view_counts(
        rename_card_key_to_product_pk(CleanData.read(spark, source).events), user_id
    )


def generate_recommendations(
    spark: SparkSession, source: str, user_id: int = USER_ID
) -> dict[str, DataFrame]:
    """Return the three sections of ``user_recommendation_report``, each with its own schema."""
    results = _build_user_results(spark, source, user_id)
    return results | {
        "friend_interest": results["friend_interest"].orderBy(
            F.desc("score"), "product_pk"
        )
    }


def user_recommendation_report(
    spark: SparkSession, source: str, user_id: int = USER_ID
) -> DataFrame:
    """Report a user's friends (stored direction), view counts and all friend interest scores."""
    results = _build_user_results(spark, source, user_id)
    select_exprs = {
        "friends": ["friend_id AS item_id"],
        "views": ["product_pk AS item_id", "views AS score"],
        "friend_interest": ["product_pk AS item_id", "score"],
    }
    return union_with_label(
        {name: results[name].selectExpr(*select_exprs[name]) for name in results},
        "section",
    )


def products_bought_together(
    spark: SparkSession, source: str, k: int = TOP_K
) -> DataFrame:
    """For each product, return the other products that its buyers purchased most often."""
    return baskets.bought_together(CleanData.read(spark, source).distinct_events, k)


def approx_popular_products(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the top products by views, cart additions and purchases, for users without friends."""
    return sketches.popular_products(RawInputs(spark, source).events)


def _build_user_results(
    spark: SparkSession, source: str, user_id: int
) -> dict[str, DataFrame]:
    data = CleanData.read(spark, source)
    events = rename_card_key_to_product_pk(data.events)
    user_friendships = data.friends.filter(
        (F.col("friend1") == user_id) | (F.col("friend2") == user_id)
    )
    return {
        "friends": recommendations.get_friend_links(
            build_friend_edges(user_friendships, both_ways=False), user_id
        ),
        "views": recommendations.user_view_counts(events, user_id),
        "friend_interest": recommendations.friend_scores(
            events, build_friend_edges(user_friendships), user_id
        ),
    }
