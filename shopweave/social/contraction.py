"""Iterative graph contraction helpers shared by connected components and community detection.

``edges`` contains every edge in both directions as (node, neighbor). An iteration's ``leaders``
maps each node to the node it is merged into, as (node, leader).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize


def propagate_leaders(leaders: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Replace each leader with its own leader in ``next_mapping``, if it has one."""
    next_leaders = next_mapping.selectExpr("node AS leader", "leader AS next")
    return skew_join(leaders, next_leaders, "leader", "left").selectExpr(
        "node", "nvl(next, leader) AS leader"
    )


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, preserving other columns."""
    joined = skew_join(
        skew_join(edges, leaders, "node"), leaders.toDF("neighbor", "other"), "neighbor"
    )
    return joined.drop("node", "neighbor").withColumnsRenamed(
        {"leader": "node", "other": "neighbor"}
    )


def resolve_final_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final leader, joining the last (smallest) mappings first."""
    leaders = leader_mappings[-1]
    for previous_mapping in reversed(leader_mappings[:-1]):
        leaders = propagate_leaders(previous_mapping, leaders)
    return leaders


def assign_group_ids(leaders: DataFrame, prefix: str) -> DataFrame:
    """Return each user_id with ``<prefix>_id`` (its group's lowest id) and ``<prefix>_size``."""
    groups = leaders.groupBy("leader").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    # One group may contain nearly every user. Materializing the groups gives Spark size statistics,
    # so it can choose a broadcast join before shuffling the users on a skewed key.
    labeled_nodes = skew_join(leaders, materialize(groups), "leader")
    return labeled_nodes.selectExpr("node AS user_id", f"{prefix}_id", f"{prefix}_size")
