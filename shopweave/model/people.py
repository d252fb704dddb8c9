"""Users, their clients and their friendships. A client is one device of a user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.ordered import add_row_numbers_per_key
from shopweave.operators.stacking import union_all


def get_first_row_per_client(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each client's first row, including null values."""
    return df.groupBy("client_id").agg(
        *(F.min_by(name, "line_no").alias(name) for name in columns)
    )


def get_messaged_clients(messages: DataFrame) -> DataFrame:
    """Return each client in ``messages``, with the user and device from its first raw row."""
    return get_first_row_per_client(messages, "user_id", "user_device_id").selectExpr(
        "*", "CAST(NULL AS date) AS first_purchase_date", "'messages' AS origin"
    )


def merge_first_purchases(clients: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Upsert a first-purchase file: fill in missing dates for existing clients and insert new ones.

    Uses each client's first row in the file, not its earliest date. Existing clients keep their
    user. The merge is idempotent.
    """
    updates_df = get_first_row_per_client(
        first_purchases, "user_id", "user_device_id", "first_purchase_date"
    )
    merged_df = clients.alias("known").join(
        updates_df.alias("new"), "client_id", "full"
    )
    return merged_df.selectExpr(
        "client_id",
        "coalesce(known.user_id, new.user_id) AS user_id",
        "coalesce(known.user_device_id, new.user_device_id) AS user_device_id",
        "coalesce(known.first_purchase_date, new.first_purchase_date) AS first_purchase_date",
        """CASE WHEN known.origin IS NULL THEN 'first_purchases'
                WHEN known.origin = 'messages' AND new.user_id IS NOT NULL THEN 'both'
                ELSE known.origin END AS origin""",
    )


def clients(messages: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Return every client in either input with its user, device, first purchase date and origin."""
    return merge_first_purchases(get_messaged_clients(messages), first_purchases)


def get_overflow_clients(clients: DataFrame, limit: int) -> DataFrame | None:
    """Return clients beyond each user's first ``limit``, with their rank by client id as ``slot``.

    Returns None in the usual case where no user exceeds the limit.
    """
    users_over_limit = clients.groupBy("user_id").count().filter(F.col("count") > limit)
    if users_over_limit.isEmpty():
        return None
    candidate_clients = materialize(
        skew_join(clients, users_over_limit, "user_id", "left_semi")
    )
    ranked_clients = add_row_numbers_per_key(
        candidate_clients, ["user_id"], ["client_id"], "slot"
    )
    return materialize(ranked_clients.filter(F.col("slot") > limit))


def users(
    messages: DataFrame,
    events: DataFrame,
    first_purchases: DataFrame,
    friends: DataFrame,
) -> DataFrame:
    """Return all distinct user ids, using only each client's first row in ``first_purchases``."""
    user_id_dfs = [
        messages.select("user_id"),
        events.select("user_id"),
        get_first_row_per_client(first_purchases, "user_id").select("user_id"),
        friends.selectExpr("explode(array(friend1, friend2)) AS user_id"),
    ]
    return union_all(user_id_dfs).distinct()


def normalize_pair_order(friends: DataFrame) -> DataFrame:
    """Put the smaller id of every pair first."""
    pair_columns = ("friend1", "friend2")
    return friends.withColumns(
        {"friend1": F.least(*pair_columns), "friend2": F.greatest(*pair_columns)}
    )


def canonical_friends(friends: DataFrame) -> DataFrame:
    """Deduplicate undirected friendships, putting the smaller id first. Self-pairs are retained."""
    return normalize_pair_order(friends.select("friend1", "friend2")).distinct()


def build_friend_edges(
    friends: DataFrame, both_ways: bool = True, self_pairs: bool = True
) -> DataFrame:
    """Convert canonical friendships to distinct (user_id, friend_id) edges.

    If ``both_ways`` is false, only the stored direction is returned, from smaller id to larger.
    """
    pairs = friends if self_pairs else friends.filter("friend1 <> friend2")
    if not both_ways:
        return pairs.selectExpr("friend1 AS user_id", "friend2 AS friend_id")
    directed_edges = pairs.selectExpr(
        "stack(2, friend1, friend2, true, friend2, friend1, friend1 <> friend2)"
        " AS (user_id, friend_id, is_new)"
    )
    return directed_edges.filter("is_new").drop("is_new")
