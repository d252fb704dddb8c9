"""Shortest and longest paths to every user, converging in few iterations even on long chains.

The iteration state, ``ways``, holds two kinds of rows. A row with ``via`` set is a weighted edge:
the user is ``length`` hops from that predecessor. A row with a null ``via`` is the best complete
path found so far, from ``origin``. Each iteration relaxes the edges, as in Bellman-Ford. It also
applies pointer jumping: an edge skips a predecessor that has only one edge to follow, so each
iteration halves a chain without increasing the number of edges.

An edge is dropped once its predecessor's path is final. A user is removed from the state once their
path is final and no edge references them, so each iteration processes only unsettled users.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import IncrementalCheckpointer
from shopweave.operators.stacking import union_all


def shortest_paths(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the minimum ``length`` per reachable user_id, breaking ties by smallest ``origin``.

    ``starts`` holds these columns for the source users. ``steps`` holds the directed edges from
    ``via`` to user_id.
    """
    return _find_optimal_paths(starts, steps, [], F.min, shortest=True)


def longest_paths(
    starts: DataFrame, steps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum ``length`` and minimum ``origin`` over all paths, per group and user_id.

    The inputs are the same as for ``shortest_paths``, but the graph must be acyclic.
    """

    def aggregate_paths(path: Column) -> Column:
        return F.struct(
            F.max(path.length).alias("length"), F.min(path.origin).alias("origin")
        )

    return _find_optimal_paths(
        starts, steps, group_cols, aggregate_paths, shortest=False
    )


def _find_optimal_paths(
    starts: DataFrame,
    steps: DataFrame,
    group_cols: Sequence[str],
    aggregate_paths: Callable[[Column], Column],
    shortest: bool,
) -> DataFrame:
    user_key = [*group_cols, "user_id"]
    checkpointer = IncrementalCheckpointer(starts.sparkSession)
    ways, metrics = checkpointer.save(
        union_all([starts, steps.withColumn("length", F.lit(1).cast("bigint"))]),
        F.lit(False),
        F.expr("count(via) AS steps"),
        F.expr("min(IF(via IS NULL, length, NULL)) AS shortest_new"),
    )
    # An edge spanning more hops than the graph has edges contains a cycle and is never optimal.
    is_within_bound = F.isnull("via") | (F.col("length") <= metrics["steps"])
    while metrics["shortest_new"] is not None:
        # Every later path extends a newly updated one, so it is longer than the shortest of those.
        final_up_to = metrics["shortest_new"] if shortest else None
        best = (
            _extended(ways, user_key, final_up_to)
            .filter(is_within_bound)
            .groupBy(*user_key, "via")
        )
        best = best.agg(
            aggregate_paths(F.struct("length", "origin")).alias("path"),
            aggregate_paths(F.col("earlier")).alias("earlier"),
            F.bool_or("settled").alias("settled"),
        )
        ways, metrics = checkpointer.save(
            best.selectExpr(
                *user_key, "via", "path.*", "NOT path <=> earlier AS is_new", "settled"
            ),
            F.col("settled"),
            F.expr("min(IF(is_new AND via IS NULL, length, NULL)) AS shortest_new"),
        )
    paths = checkpointer.with_settled(
        ways.filter("via IS NULL").select(*user_key, "length", "origin")
    )
    return paths.withColumn("length", F.col("length").cast("int"))


def _extended(
    ways: DataFrame, user: Sequence[str], final_up_to: int | None
) -> DataFrame:
    """Return the current paths, the edges after pointer jumping, and the new candidate paths."""
    edges = ways.filter("via IS NOT NULL")
    is_final = "count(via) = 0"
    predecessors = edges.selectExpr(*user[:-1], "via AS user_id", "true AS followed")
    if final_up_to is not None:
        is_final_path = f"via IS NULL AND length <= {final_up_to}"
        edges = skew_join(
            edges, ways.filter(is_final_path).select(*user), user, "left_anti"
        )
        is_final += f" OR count_if({is_final_path}) > 0"

    edge_struct = "IF(via IS NULL, NULL, struct(via, length, origin))"
    low_degree_edges = (
        f"IF(count(via) <= 2, array(min({edge_struct}), max({edge_struct})), NULL)"
    )
    users = (
        union_all([ways, predecessors])
        .groupBy(*user)
        .agg(
            F.expr(
                "max(IF(origin IS NULL, NULL, struct(via, length, origin))) AS whole"
            ),
            F.expr(f"IF({is_final}, array(), {low_degree_edges}) AS few"),
            F.expr(f"({is_final}) AND count(followed) = 0 AS leaves"),
        )
    )
    current_paths = users.filter("whole IS NOT NULL").selectExpr(
        *user,
        "whole.*",
        "struct(whole.length, whole.origin) AS earlier",
        "leaves AS settled",
    )

    joined = skew_join(
        edges, users.withColumnRenamed("user_id", "via"), [*user[:-1], "via"]
    )
    upstream_edges = "filter(array_distinct(few), way -> way.via <> user_id)"
    no_jump = "array(struct(via, 0L AS length, origin))"
    extensions = f"array_append(IF(few IS NULL OR size({upstream_edges}) > 1, {no_jump}, {upstream_edges}), whole)"
    candidates = joined.selectExpr(
        "*", f"explode(array_compact({extensions})) AS next"
    ).selectExpr(*user, "next.via", "length + next.length AS length", "next.origin")
    return union_all([current_paths, candidates])
