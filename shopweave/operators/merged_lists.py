"""Top-k items by summed weight across several lists, for many owners at once.

An owner subscribes to lists: a user to their friends' product lists, or a text to its terms'
posting lists. The naive plan joins every owner to every entry of their lists, which is quadratic
when a long list has many subscribers. This operator returns the same result without that fan-out.

An owner's longest lists form a *bundle*, and each distinct bundle is aggregated once. An item that
is in none of the owner's other lists has only its bundle weight, so it can be in the owner's top
``k`` only if it is in the bundle's top ``k``. It is therefore enough to take those ``k`` items,
add the entries of the other lists, and look up the bundle weight of these candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize, materialize_with_count
from shopweave.operators.ranking import SortOrder, top_k
from shopweave.operators.stacking import union_all

# These control which lists are bundled and which are joined directly. They never change the result.
LONG_LIST_THRESHOLD = 256
_BUNDLE_SIZE = 8
_BUNDLE_LENGTH_RATIO = 8


def top_k_from_merged_lists(
    subscriptions: DataFrame,
    entries: DataFrame,
    item_cols: Sequence[str],
    order: SortOrder,
    k: int,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Return each owner's top ``k`` items as (owner, item columns, weight, place).

    ``subscriptions`` holds distinct (owner, list) rows. ``entries`` holds one row per list and item
    with a positive integer ``weight``. ``order`` must sort items best first and without ties, by
    their columns and summed ``weight``; a higher weight must never rank an item lower.
    """
    entries = materialize(entries)
    bundles, heavy_owner_count = materialize_with_count(
        _build_list_bundles(subscriptions, entries, long_list)
    )

    def sum_weights(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, *item_cols).agg(F.sum("weight").alias("weight"))

    def get_light_owner_top_k(light_subscriptions: DataFrame) -> DataFrame:
        # At most long_list ** 2 entries per owner, so one shuffle serves both sum and ranking.
        owner_entries = skew_join(light_subscriptions, entries, "list").repartition(
            "owner"
        )
        return top_k(sum_weights(owner_entries, "owner"), ["owner"], order, k)

    if not heavy_owner_count:
        return get_light_owner_top_k(subscriptions)

    bundle_lists = (
        bundles.select("bundle").distinct().withColumn("list", F.explode("bundle"))
    )
    bundle_totals = sum_weights(skew_join(bundle_lists, entries, "list"), "bundle")
    bundle_top_k = top_k(bundle_totals, ["bundle"], order, k).select(
        "bundle", *item_cols
    )
    bundle_candidates = skew_join(bundles, bundle_top_k, "bundle").withColumn(
        "weight", F.lit(0)
    )

    with_bundles = skew_join(subscriptions, bundles, "owner", "left")
    unbundled_entries = skew_join(
        with_bundles.filter("NOT array_contains(bundle, list)"), entries, "list"
    )
    candidates = sum_weights(
        union_all([bundle_candidates, unbundled_entries]), "owner", "bundle"
    )
    bundle_weights = bundle_totals.withColumnRenamed("weight", "shared")
    totals = skew_join(
        candidates, bundle_weights, ["bundle", *item_cols], "left"
    ).selectExpr("owner", *item_cols, "weight + coalesce(shared, 0) AS weight")
    heavy_owner_top_k = top_k(totals, ["owner"], order, k)
    return get_light_owner_top_k(with_bundles.filter("bundle IS NULL")).unionByName(
        heavy_owner_top_k
    )


def _build_list_bundles(
    subscriptions: DataFrame, entries: DataFrame, long_list: int
) -> DataFrame:
    """Return each heavy owner with the ids of their longest lists of comparable length.

    An owner is heavy if they subscribe to a long list or to more than ``long_list`` lists. The
    bundle is empty if all of their lists are short.
    """
    list_lengths = (
        entries.groupBy("list")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > long_list)
    )
    longest_lists = top_k(
        skew_join(subscriptions, list_lengths, "list"),
        ["owner"],
        [F.desc("length"), "list"],
        _BUNDLE_SIZE,
    )
    high_fanout_owners = (
        subscriptions.groupBy("owner")
        .count()
        .filter(F.col("count") > long_list)
        .select("owner")
    )
    candidate_lists = (
        union_all(
            [
                longest_lists.selectExpr("owner", "struct(list, length) AS one"),
                high_fanout_owners,
            ]
        )
        .groupBy("owner")
        .agg(F.collect_list("one").alias("lists"))
    )
    filter_expr = f"filter(lists, one -> one.length * {_BUNDLE_LENGTH_RATIO} >= array_max(lists.length))"
    return candidate_lists.selectExpr(
        "owner", f"sort_array({filter_expr}.list) AS bundle"
    )
