"""Campaign effectiveness metrics based on the behaviours recorded by the mailer.

The main input is *responses*: one row per send and behaviour for the retained campaigns, with
campaign_id, campaign_type, client_id, sent_at, the campaign's started_at and finished_at, and the
behaviour's type and happened_first_time. A send without a behaviour has one row with a null type.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.ids import extract_user_id
from shopweave.functions.measures import days, timestamp_or_now, percent
from shopweave.model.messages import ENGAGEMENT_TYPES
from shopweave.model.people import build_friend_edges
from shopweave.operators.joins import (
    find_friends_within_groups,
    mark_matches,
    skew_join,
)
from shopweave.operators.lineage import materialize

CAMPAIGN_KEY = ["campaign_id", "campaign_type"]


@dataclass(frozen=True)
class AttributionWindow:
    """Time window for attributing a behaviour to its message's campaign. Bounds are inclusive.

    The behaviour must occur within ``days`` of the send and, for a bulk campaign, while the
    campaign is active. Unfinished campaigns are active until ``as_of``, which defaults to now.
    """

    as_of: datetime | str | None = None
    days: int = 30

    def covers(self) -> Column:
        event_time = F.col("happened_first_time")
        sent_at = F.col("sent_at")
        is_active = event_time.between(
            F.col("started_at"), F.coalesce("finished_at", timestamp_or_now(self.as_of))
        )
        is_within_window = event_time.between(sent_at, sent_at + days(self.days))
        return is_within_window & ((F.col("campaign_type") != "bulk") | is_active)


def campaign_interactions(responses: DataFrame, window: AttributionWindow) -> DataFrame:
    """Return the distinct behaviours attributed to each campaign."""
    return (
        responses.filter(window.covers())
        .selectExpr(
            "client_id",
            *CAMPAIGN_KEY,
            "happened_first_time AS interaction_time",
            "type AS interaction_type",
        )
        .distinct()
    )


def purchasing_users(interactions: DataFrame) -> DataFrame:
    """Return each campaign's distinct buyers across devices, with one null row for unknown ones."""
    purchases = interactions.filter("interaction_type = 'purchased'")
    return purchases.select(
        extract_user_id().alias("user_id"), *CAMPAIGN_KEY
    ).distinct()


def friend_purchases(buyers: DataFrame, friends: DataFrame) -> DataFrame:
    """Return buyers with a friend of lower or equal id who bought under the same campaign id.

    The campaign type is taken from the friend's purchase.
    """
    # The collected list is bounded by the number of campaign types that share an id.
    campaign_buyers = buyers.groupBy("campaign_id", "user_id").agg(
        F.collect_list("campaign_type").alias("types")
    )
    friend_pairs = find_friends_within_groups(
        friends, materialize(campaign_buyers), ["campaign_id"]
    )
    return friend_pairs.selectExpr(
        "greatest(one, other).user_id AS friend_user_id",
        "campaign_id",
        "explode(least(one, other).types) AS campaign_type",
    ).distinct()


def campaign_scores(
    responses: DataFrame,
    friends: DataFrame,
    window: AttributionWindow,
    strict_type: bool = False,
) -> DataFrame:
    """Compute reach, engagement, buyers, buyers with a buying friend, and conversion per campaign.

    ``total_messages`` counts distinct clients. By default, a recipient's behaviour is attributed to
    every campaign with the same id that reached them; ``strict_type`` also requires the same type.

    Sends are aggregated by client, then user, then buyer before joining friendships. This avoids
    join fan-out and distributes large campaigns across partitions by client.
    """
    scope_keys = CAMPAIGN_KEY if strict_type else ["campaign_id"]

    def any_in_scope(flag_col: str, id_col: str) -> Column:
        scope_window = Window.partitionBy("campaign_id", id_col)
        return (
            F.col(flag_col) if strict_type else F.bool_or(flag_col).over(scope_window)
        )

    attributed_type = F.when(window.covers(), F.col("type"))
    per_client = responses.groupBy(*CAMPAIGN_KEY, "client_id").agg(
        F.bool_or(attributed_type.isin(*ENGAGEMENT_TYPES)).alias("engaged"),
        F.bool_or(attributed_type == "purchased").alias("bought"),
    )
    per_user = (
        per_client.withColumn("engaged", any_in_scope("engaged", "client_id"))
        .groupBy(*CAMPAIGN_KEY, extract_user_id().alias("user_id"))
        .agg(
            F.count("*").alias("clients"),
            F.count_if("engaged").alias("engaged"),
            F.bool_or("bought").alias("bought"),
        )
    )
    # Collapse each campaign's non-buyers into a single row with a null user_id.
    per_buyer = materialize(
        per_user.withColumn(
            "user_id", F.when(any_in_scope("bought", "user_id"), F.col("user_id"))
        )
        .groupBy(*CAMPAIGN_KEY, "user_id")
        .agg(F.sum("clients").alias("clients"), F.sum("engaged").alias("engaged"))
    )

    buyers = per_buyer.select(*scope_keys, "user_id").dropna().distinct()
    friend_pairs = find_friends_within_groups(friends, buyers, scope_keys)
    friend_buyers = friend_pairs.selectExpr(
        *scope_keys, "greatest(one, other).user_id AS user_id"
    ).distinct()
    flagged_buyers = mark_matches(per_buyer, friend_buyers, "follows_friend")
    scores = flagged_buyers.groupBy(*CAMPAIGN_KEY).agg(
        F.sum("clients").alias("total_messages"),
        F.sum("engaged").alias("clients_with_interaction"),
        F.count("user_id").alias("users_purchased"),
        F.count_if("follows_friend").alias("friends_who_also_purchased"),
    )
    return with_conversion_rate(scores)


def with_conversion_rate(scores: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: buyers as a percentage of clients."""
    return scores.withColumn(
        "conversion_rate", percent(F.col("users_purchased"), F.col("total_messages"))
    )


def top_campaigns(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` campaigns by conversion rate, breaking ties by lowest id, then type."""
    return scores.orderBy(F.desc("conversion_rate"), *CAMPAIGN_KEY).limit(k)


def friend_buyer_lift(
    responses: DataFrame, friends: DataFrame, window: AttributionWindow
) -> DataFrame:
    """Compute each campaign's conversion for recipients with and without a friend who bought."""
    recipients = materialize(
        responses.groupBy(*CAMPAIGN_KEY, extract_user_id().alias("user_id"))
        .agg(
            F.bool_or((F.col("type") == "purchased") & window.covers()).alias("bought")
        )
        .filter("user_id IS NOT NULL")
    )
    exposed_users = _with_buying_friend(recipients, friends)
    group_counts = (
        mark_matches(recipients, exposed_users, "has_buying_friend")
        .groupBy(*CAMPAIGN_KEY, "has_buying_friend")
        .agg(F.count("*").alias("recipients"), F.count_if("bought").alias("buyers"))
    )
    return group_counts.withColumn(
        "conversion_rate", percent(F.col("buyers"), F.col("recipients"))
    )


def _with_buying_friend(recipients: DataFrame, friends: DataFrame) -> DataFrame:
    """Return distinct (campaign, user) pairs: a superset of the recipients with a buying friend.

    Only buyers' friend edges are considered. To limit fan-out, each edge is joined to the smaller
    of two sets: the campaigns the buyer bought under, or the campaigns that reached the friend.
    """
    purchases = recipients.filter("bought").selectExpr(
        *CAMPAIGN_KEY, "user_id AS friend_id"
    )
    received_campaigns = recipients.select(*CAMPAIGN_KEY, "user_id")
    purchase_counts = purchases.groupBy("friend_id").agg(F.count("*").alias("bought"))
    received_counts = received_campaigns.groupBy("user_id").agg(
        F.count("*").alias("reached")
    )
    edges = skew_join(
        build_friend_edges(friends, self_pairs=False), purchase_counts, "friend_id"
    )
    edges = materialize(skew_join(edges, received_counts, "user_id"))

    via_purchases = skew_join(edges.filter("bought <= reached"), purchases, "friend_id")
    via_messages = skew_join(
        edges.filter("bought > reached"), received_campaigns, "user_id"
    )
    via_messages = skew_join(via_messages, purchases, purchases.columns, "left_semi")
    return (
        via_purchases.unionByName(via_messages)
        .select(*received_campaigns.columns)
        .distinct()
    )
