"""Jobs that analyse the friendship graph for campaign targeting."""

from pyspark.sql import DataFrame, SparkSession

from shopweave.model.clean import CleanData
from shopweave.social import communities, components, influence, spread


def friend_components(spark: SparkSession, source: str) -> DataFrame:
    """Group users into connected components, which bound word-of-mouth reach."""
    return components.connected_components(CleanData.read(spark, source).friends)


def friend_communities(
    spark: SparkSession, source: str, resolution: float = 1.0
) -> DataFrame:
    """Detect densely connected communities of users that can be targeted together."""
    return communities.detect_communities(
        CleanData.read(spark, source).friends, resolution
    )


def friend_influence_rank(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Score users by PageRank to find well-connected seed users for a campaign."""
    return influence.page_rank(CleanData.read(spark, source).friends, iterations)


def buyer_friend_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's hop distance to the nearest user who purchased from any message."""
    data = CleanData.read(spark, source)
    return spread.distance_to_buyers(
        data.raw.messages.filter("is_purchased"), data.friends
    )


def purchase_cascades(spark: SparkSession, source: str) -> DataFrame:
    """Trace chains of successive purchases among friends within the same campaign."""
    data = CleanData.read(spark, source)
    return spread.purchase_cascades(data.sends, data.friends)
