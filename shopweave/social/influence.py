"""PageRank influence scores over the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.people import build_friend_edges
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import IterationCheckpointer, materialize

# Iterations between two checkpoints reuse a single shuffle of the edges.
_CHECKPOINT_INTERVAL = 5


def page_rank(
    friends: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return friend_count and the PageRank score for each user with a friend. Scores sum to 1."""
    edges = materialize(build_friend_edges(friends, self_pairs=False))
    checkpointer = IterationCheckpointer(friends.sparkSession)
    degrees, user_count = checkpointer.save(
        edges.groupBy("user_id").agg(F.count("*").alias("friend_count"))
    )
    uniform_score = 1 / max(user_count, 1)

    ranks = degrees.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = ranks.selectExpr(
            "user_id AS friend_id", "score / friend_count AS share"
        )
        ranks = (
            skew_join(edges, contributions, "friend_id")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("friend_count"),
                (F.sum("share") * damping + (1 - damping) * uniform_score).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            ranks, _ = checkpointer.save(ranks)
    return ranks
