"""Product recommendations based on a user's own views and their friends' activity.

``events`` are distinct shop events with a product_pk, and ``edges`` are (user_id, friend_id) rows
from ``build_friend_edges``. Each function returns results for all users unless given a ``user_id``.
Scores count events, not friends, and a user's own products are not excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.documents import rename_card_key_to_product_pk
from shopweave.operators.joins import skew_join
from shopweave.operators.merged_lists import top_k_from_merged_lists
from shopweave.operators.ranking import top_k


def get_friend_links(edges: DataFrame, user_id: int | None = None) -> DataFrame:
    """Return a user's outgoing friend edges."""
    return _filter_by_user(edges, user_id)


def user_view_counts(events: DataFrame, user_id: int | None = None) -> DataFrame:
    """Count views per user and product across all sessions."""
    views = _filter_by_user(events, user_id).filter("event_type = 'view'")
    return views.groupBy("user_id", "product_pk").agg(F.count("*").alias("views"))


def session_views(
    events: DataFrame, user_id: int | None = None, user_session: str | None = None
) -> DataFrame:
    """Count views per user, session and product_id, taking the minimum brand in each group.

    ``events`` must include product_id and brand. If ``user_session`` is given, return only that
    session's products, sorted by descending view count.
    """
    views = _filter_by_user(events, user_id).filter(
        "event_type = 'view' AND user_session IS NOT NULL"
    )
    view_counts = views.groupBy("user_id", "user_session", "product_id").agg(
        F.min("brand").alias("brand"), F.count("*").alias("views")
    )
    if user_session is None:
        return view_counts
    return view_counts.filter(F.col("user_session") == user_session).orderBy(
        F.desc("views"), "product_id"
    )


def friend_scores(
    events: DataFrame, edges: DataFrame, user_id: int | None = None
) -> DataFrame:
    """Return every product a user's friends interacted with, using the event count as ``score``.

    When run for all users, the result is as large as all their friends' histories combined. Use
    ``friend_recommendations`` when only the top products are needed.
    """
    edges = _filter_by_user(edges, user_id)
    if user_id is not None:
        events = skew_join(
            events, edges.selectExpr("friend_id AS user_id"), "user_id", "left_semi"
        )
    event_counts = events.groupBy(
        F.col("user_id").alias("friend_id"), "product_pk"
    ).count()
    return (
        skew_join(edges, event_counts, "friend_id")
        .groupBy("user_id", "product_pk")
        .agg(F.sum("count").alias("score"))
    )


def friend_recommendations(
    events: DataFrame, edges: DataFrame, k: int = 10, user_id: int | None = None
) -> DataFrame:
    """Return each user's top ``k`` products by ``friend_scores``, with the rank in ``place``.

    Ties are broken by lowest product key.
    """
    if user_id is not None:
        return top_k(
            friend_scores(events, edges, user_id),
            ["user_id"],
            [F.desc("score"), "product_pk"],
            k,
        )
    user_friends = edges.selectExpr("user_id AS owner", "friend_id AS list")
    event_counts = events.groupBy(F.col("user_id").alias("list"), "product_pk").agg(
        F.count("*").alias("weight")
    )
    top_products = top_k_from_merged_lists(
        user_friends, event_counts, ["product_pk"], [F.desc("weight"), "product_pk"], k
    )
    return top_products.selectExpr(
        "owner AS user_id", "product_pk", "weight AS score", "place"
    )


def friend_purchase_recommendations(
    events: DataFrame,
    cards: DataFrame,
    edges: DataFrame,
    k: int = 10,
    user_id: int | None = None,
) -> DataFrame:
    """Recommend the product cards that a user's friends purchased most often.

    ``events`` and ``cards`` must include product_card_pk.
    """
    top_products = friend_recommendations(
        rename_card_key_to_product_pk(events).filter("event_type = 'purchase'"),
        edges,
        k,
        user_id,
    )
    column_renames = {"product_pk": "product_card_pk", "score": "popularity_score"}
    return _with_brands(
        top_products, rename_card_key_to_product_pk(cards)
    ).withColumnsRenamed(column_renames)


def friend_interest_recommendations(
    events: DataFrame,
    products: DataFrame,
    edges: DataFrame,
    k: int = 10,
    user_id: int | None = None,
) -> DataFrame:
    """Recommend the products that a user's friends interacted with most, across all event types."""
    top_products = friend_recommendations(events, edges, k, user_id)
    return _with_brands(top_products, products).withColumnRenamed(
        "score", "friend_interest"
    )


def _with_brands(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    enriched = skew_join(
        recommendations, products.select("product_pk", "brand"), "product_pk"
    )
    return enriched.select("user_id", "place", "product_pk", "brand", "score")


def _filter_by_user(df: DataFrame, user_id: int | None) -> DataFrame:
    return df if user_id is None else df.filter(F.col("user_id") == user_id)
