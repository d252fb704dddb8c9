"""Inner and left-sided joins that a plain ``DataFrame.join`` on column names cannot express."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. These conditions fail in the common cases of
    joining a per-key aggregate or grouping by the join key afterwards. Also comparing the keys
    through an identity expression that is opaque to the planner restores both. The plain equality
    is kept so that filters on the key are still pushed down to both sides. A plain join is cheaper
    when the keys cannot be skewed.
    """
    join_keys = [on] if isinstance(on, str) else on
    comparison = "{0} = {1} AND greatest({0}, {0}) = greatest({1}, {1})"
    return _join_with_comparison(left, right, join_keys, comparison, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality. AQE can split skewed partitions, as in ``skew_join``."""
    return _join_with_comparison(left, right, join_keys, "{0} <=> {1}", how)


def mark_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column flagging rows that match ``keys_df``, whose rows must be distinct."""
    joined = skew_join(
        df, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )
    return joined.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def find_friends_within_groups(
    friends: DataFrame, members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per friendship and group that both users belong to.

    ``members`` has one row per group and user_id. The result has the group columns and two structs,
    ``one`` and ``other``, holding each member's user_id and remaining columns. The order within a
    pair is arbitrary.

    To avoid a self-join on the group, each friendship is joined to the groups of the user with
    fewer memberships, and the other user is then looked up. A high-degree user who is in every
    group therefore costs no more than their friends' memberships.
    """
    group_counts = members.groupBy("user_id").count()
    oriented_pairs = (
        friends.transform(skew_join, group_counts.toDF("friend1", "groups1"), "friend1")
        .transform(skew_join, group_counts.toDF("friend2", "groups2"), "friend2")
        .selectExpr(
            "IF(groups1 <= groups2, friend1, friend2) AS one_id",
            "IF(groups1 <= groups2, friend2, friend1) AS other_id",
        )
    )
    detail_cols = [
        name for name in members.columns if name not in (*group_cols, "user_id")
    ]
    endpoints = members.select(
        *group_cols, "user_id", F.struct("user_id", *detail_cols)
    )
    return (
        oriented_pairs.transform(
            skew_join, endpoints.toDF(*group_cols, "one_id", "one"), "one_id"
        )
        .transform(
            skew_join,
            endpoints.toDF(*group_cols, "other_id", "other"),
            [*group_cols, "other_id"],
        )
        .select(*group_cols, "one", "other")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs from ``find_friends_within_groups`` in both orders. Self-pairs appear once."""
    group_cols = [name for name in pairs.columns if name not in ("one", "other")]
    both_orders = "array(struct(one, other), struct(other AS one, one AS other))"
    return pairs.selectExpr(*group_cols, f"inline(array_distinct({both_orders}))")


def _join_with_comparison(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    comparison: str,
    how: str,
) -> DataFrame:
    """Join on a SQL comparison template applied to each join key, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        comparison.format(f"`{key}`", f"`{aliases[key]}`") for key in join_keys
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )
