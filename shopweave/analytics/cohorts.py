"""Campaign metrics for buyers whose friends also bought, computed from nested documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.analytics.attribution import CAMPAIGN_KEY, with_conversion_rate
from shopweave.functions.ids import extract_user_id
from shopweave.model.messages import ENGAGEMENT_TYPES
from shopweave.operators.joins import (
    symmetrize_pairs,
    find_friends_within_groups,
    skew_join,
)
from shopweave.operators.lineage import materialize


def social_purchase_cohorts(
    messages: DataFrame, campaigns: DataFrame, friends: DataFrame
) -> DataFrame:
    """Score campaigns on converted messages whose user has a buying friend in the same campaign.

    No attribution window is applied. ``engaged_clients`` counts the clients that opened or clicked
    such a message; ``clients_with_interaction`` adds one to that count if any message had no
    engagement. ``friends_who_also_purchased`` is a single sampled value: the number of buying
    friends for the recipient of the message with the lowest id.
    """
    behavior_types = F.col("behaviors.type")
    is_engaged = F.arrays_overlap(
        behavior_types, F.lit(list(ENGAGEMENT_TYPES))
    ).eqNullSafe(True)
    purchases = (
        messages.filter(F.array_contains(behavior_types, "purchased"))
        .withColumnRenamed("message_type", "campaign_type")
        .transform(
            skew_join,
            campaigns.selectExpr("id AS campaign_id", "campaign_type"),
            CAMPAIGN_KEY,
            "left_semi",
        )
    )
    per_client = materialize(
        purchases.groupBy(*CAMPAIGN_KEY, "client_id").agg(
            extract_user_id().alias("user_id"),
            F.bool_or(is_engaged).alias("engaged"),
            F.bool_or(~is_engaged).alias("unengaged"),
            F.min("message_id").alias("message_id"),
        )
    )
    buyers = per_client.select(*CAMPAIGN_KEY, "user_id").dropna().distinct()
    friend_pairs = symmetrize_pairs(
        find_friends_within_groups(friends, buyers, CAMPAIGN_KEY)
    )
    friend_counts = friend_pairs.groupBy(*CAMPAIGN_KEY, "one.user_id").agg(
        F.count("*").alias("buying_friends")
    )
    scores = (
        skew_join(per_client, friend_counts, [*CAMPAIGN_KEY, "user_id"])
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("total_messages"),
            (F.count_if("engaged") + F.bool_or("unengaged").cast("int")).alias(
                "clients_with_interaction"
            ),
            F.count_if("engaged").alias("engaged_clients"),
            F.count_distinct("user_id").alias("users_purchased"),
            F.min_by("buying_friends", "message_id").alias(
                "friends_who_also_purchased"
            ),
        )
    )
    return with_conversion_rate(scores)
