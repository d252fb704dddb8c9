"""Connected components of the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.people import build_friend_edges
from shopweave.operators.lineage import IterationCheckpointer, materialize
from shopweave.social.contraction import (
    contract_edges,
    resolve_final_leaders,
    propagate_leaders,
    assign_group_ids,
)


def connected_components(friends: DataFrame) -> DataFrame:
    """Return the component id and size for each user in the canonical friendships."""
    edges = build_friend_edges(friends).toDF("node", "neighbor")
    return assign_group_ids(find_component_leaders(edges), "component")


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each node to its component's leader. ``edges`` must include both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the lowest hash among itself and its neighbours, then drops self-loops and
    duplicate edges. The graph shrinks by a constant factor per iteration, so even a long chain
    converges quickly.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges, edge_count = checkpointer.save(edges)
    leader_mappings: list[DataFrame] = []
    while edge_count or not leader_mappings:
        candidates = edges.selectExpr(
            "node", "explode(array(node, neighbor)) AS candidate"
        )
        min_hash_node = F.min_by(
            "candidate", F.xxhash64(F.lit(len(leader_mappings)), "candidate")
        )
        leaders = candidates.groupBy("node").agg(min_hash_node.alias("leader"))
        leader_mappings.append(materialize(propagate_leaders(leaders, leaders)))
        edges, edge_count = checkpointer.save(
            contract_edges(edges, leader_mappings[-1])
            .filter("node <> neighbor")
            .distinct()
        )
    return materialize(resolve_final_leaders(leader_mappings))
