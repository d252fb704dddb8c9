"""Community detection on the friendship graph by greedy modularity optimisation.

Each user starts in a singleton community. In each iteration, all communities simultaneously merge
with the neighbour with the highest significance, the normalised excess of observed over expected
edges (Noack and Rotta, 2009), and the graph is contracted. Once modularity converges, a refinement
phase moves individual users to their best neighbouring community. All choices depend only on
counts and hashes, so the result is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.people import build_friend_edges
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)
from shopweave.operators.ranking import keep_first
from shopweave.social.contraction import (
    contract_edges,
    resolve_final_leaders,
    propagate_leaders,
    assign_group_ids,
)


def detect_communities(
    friends: DataFrame, resolution: float = 1.0, min_gain: float = 0.05
) -> DataFrame:
    """Return the community id and size for each user with at least one friend.

    A ``resolution`` above 1 gives smaller communities. Merging stops when an iteration's relative
    modularity gain is at most ``min_gain``. After the first iteration, a merge that does not
    improve modularity is discarded.
    """
    friendships = build_friend_edges(friends, self_pairs=False).selectExpr(
        "user_id AS node", "friend_id AS neighbor", "1L AS weight"
    )
    friendships, total_weight = materialize_with_count(friendships)
    if not total_weight:
        return assign_group_ids(
            friendships.selectExpr("node", "node AS leader"), "community"
        )

    # The expected edge weight between two communities is this factor times their degree product.
    null_model_factor = resolution / total_weight
    checkpointer = IterationCheckpointer(friends.sparkSession)
    leader_mappings = []
    edges = friendships
    modularity = _compute_modularity(friendships, total_weight, null_model_factor)
    while True:
        leaders = materialize(_select_merge_partners(edges, null_model_factor))
        contracted_edges = (
            contract_edges(edges, leaders)
            .groupBy("node", "neighbor")
            .agg(F.sum("weight").alias("weight"))
        )
        edges, _ = checkpointer.save(contracted_edges)
        new_modularity = _compute_modularity(edges, total_weight, null_model_factor)
        if new_modularity > modularity or not leader_mappings:
            leader_mappings.append(leaders)
        if new_modularity - modularity <= min_gain * abs(new_modularity):
            break
        modularity = new_modularity

    members = materialize(resolve_final_leaders(leader_mappings))
    for hash_bucket in (0, 1):
        members = materialize(
            _reassign_users(friendships, members, hash_bucket, null_model_factor)
        )
    return assign_group_ids(members, "community")


def _select_merge_partners(edges: DataFrame, null_model_factor: float) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    expected = F.col("degree") * null_model_factor * F.col("other_degree")
    candidates = (
        edges.filter("node <> neighbor")
        .transform(skew_join, degrees, "node")
        .transform(skew_join, degrees.toDF("neighbor", "other_degree"), "neighbor")
        .select(
            "node",
            "neighbor",
            ((F.col("weight") - expected) / F.sqrt(expected)).alias("surplus"),
        )
    )
    self_candidates = degrees.selectExpr("node", "node AS neighbor", "0D AS surplus")
    symmetric_tiebreaker = F.xxhash64(
        F.least("node", "neighbor"), F.greatest("node", "neighbor")
    )
    best_candidates = keep_first(
        candidates.filter("surplus > 0").union(self_candidates),
        ["node"],
        [F.desc("surplus"), symmetric_tiebreaker],
    )

    # When two communities select each other, use the smaller id as the leader of both.
    choices = best_candidates.selectExpr("node", "neighbor AS leader")
    partner_choices = choices.toDF("leader", "answer")
    leaders = skew_join(choices, partner_choices, "leader").selectExpr(
        "node", "IF(answer = node, least(node, leader), leader) AS leader"
    )
    return propagate_leaders(leaders, leaders)


def _compute_modularity(
    edges: DataFrame, total_weight: int, null_model_factor: float
) -> float:
    """Compute modularity, treating each node of the contracted graph as one community."""
    communities = edges.groupBy("node").agg(
        F.expr("sum(IF(node = neighbor, weight, 0)) AS inside"),
        F.sum("weight").cast("decimal(18, 0)").alias("degree"),
    )
    internal_weight, squared_degree_sum = communities.selectExpr(
        "sum(inside)", "sum(degree * degree)"
    ).first()
    return (
        internal_weight - float(squared_degree_sum) * null_model_factor
    ) / total_weight


def _reassign_users(
    friendships: DataFrame,
    members: DataFrame,
    hash_bucket: int,
    null_model_factor: float,
) -> DataFrame:
    """Move each user in one of two hash buckets to the community with the highest modularity gain.

    Moving all users at once would let friends swap communities with each other.
    """
    degrees = friendships.groupBy("node").agg(F.count("*").alias("degree"))
    users = members.join(degrees, "node").selectExpr("node", "leader AS home", "degree")
    community_degrees = users.groupBy(F.col("home").alias("leader")).agg(
        F.sum("degree").alias("community_degree")
    )

    active_edges = friendships.filter(F.xxhash64("node").bitwiseAND(1) == hash_bucket)
    community_edges = skew_join(
        active_edges, members.toDF("neighbor", "leader"), "neighbor"
    ).select("node", "leader", "weight")
    candidates = (
        community_edges.union(members.withColumn("weight", F.lit(0)))
        .groupBy("node", "leader")
        .agg(F.sum("weight").alias("ties"))
    )
    other_members_degree = F.expr("community_degree - IF(leader = home, degree, 0)")
    gain = F.col("ties") - F.col("degree") * null_model_factor * other_members_degree
    order_by = [gain.desc(), F.col("leader") != F.col("home"), "leader"]
    enriched_candidates = skew_join(
        skew_join(candidates, community_degrees, "leader"), users, "node"
    )
    return keep_first(enriched_candidates, ["node"], order_by).select("node", "leader")
