"""Purchase propagation over the friendship graph, with no limit on path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.people import build_friend_edges
from shopweave.operators.joins import (
    symmetrize_pairs,
    find_friends_within_groups,
    skew_join,
)
from shopweave.operators.lineage import materialize, materialize_with_count
from shopweave.operators.stacking import union_all
from shopweave.social.paths import longest_paths, shortest_paths

# BFS continues while the frontier exceeds 1/N of the visited users. Affects performance only.
_FRONTIER_SHARE = 50


def distance_to_buyers(buyers: DataFrame, friends: DataFrame) -> DataFrame:
    """Return ``hops`` to the nearest buyer and that buyer's id for each buyer and friend.

    Ties go to the smallest buyer id. Both columns are null if no buyer is reachable. A multi-source
    breadth-first search covers most of a social graph in a few iterations. It continues while the
    frontier is growing or is still a significant fraction of the visited users. The remaining
    subgraph contains the long chains and is handled by ``shortest_paths``.
    """
    edges = materialize(build_friend_edges(friends).toDF("user_id", "via"))
    frontier, frontier_size = materialize_with_count(
        buyers.selectExpr("user_id", "0 AS length", "user_id AS origin").distinct()
    )
    visited_levels: list[DataFrame] = []
    previous_size = visited_count = 0
    while frontier_size > min(previous_size, visited_count // _FRONTIER_SHARE):
        visited_levels.append(frontier)
        neighbors = (
            skew_join(edges, frontier.withColumnRenamed("user_id", "via"), "via")
            .groupBy("user_id")
            .agg(F.expr("min(length) + 1 AS length"), F.min("origin").alias("origin"))
        )
        # The graph is undirected, so any visited neighbor is in the last two frontiers.
        unvisited = neighbors.join(
            union_all(visited_levels[-2:]), "user_id", "left_anti"
        )
        previous_size = frontier_size
        visited_count = visited_count + frontier_size
        frontier, frontier_size = materialize_with_count(unvisited)

    remaining_edges = skew_join(
        edges, union_all([*visited_levels, frontier]), "user_id", "left_anti"
    )
    paths = union_all(
        [
            *visited_levels,
            shortest_paths(frontier, remaining_edges.filter("user_id <> via")),
        ]
    )
    all_users = edges.select("user_id").distinct().join(paths, "user_id", "full")
    return all_users.selectExpr(
        "user_id", "length AS hops", "origin AS nearest_buyer_id"
    )


def purchase_cascades(sends: DataFrame, friends: DataFrame) -> DataFrame:
    """Trace the chains of friends who purchased strictly before each buyer, per campaign.

    ``depth`` is the length of the longest chain that ends at a buyer, and ``origin_user_id`` is the
    smallest user id at which any chain ending at that buyer starts.
    """
    campaign_key = ["campaign_id", "message_type"]
    buyer_key = [*campaign_key, "user_id"]
    purchases = sends.filter("is_purchased AND purchased_at IS NOT NULL")
    buyers = materialize(
        purchases.groupBy(*buyer_key).agg(F.min("purchased_at").alias("bought_at"))
    )
    edges = materialize(
        symmetrize_pairs(find_friends_within_groups(friends, buyers, campaign_key))
        .filter("one.bought_at > other.bought_at")
        .selectExpr(*campaign_key, "one.user_id", "other.user_id AS via")
    )
    origins = buyers.join(edges.select(*buyer_key).distinct(), buyer_key, "left_anti")
    initial_paths = origins.selectExpr(*buyer_key, "0 AS length", "user_id AS origin")
    cascades = buyers.join(longest_paths(initial_paths, edges, campaign_key), buyer_key)
    return cascades.withColumnsRenamed({"length": "depth", "origin": "origin_user_id"})
