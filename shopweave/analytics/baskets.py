"""Co-purchase analysis: products bought by the same users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.merged_lists import top_k_from_merged_lists
from shopweave.operators.ranking import top_k


def bought_together(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` other products by shared buyers per product id, breaking ties by id.

    Each ranking is computed by merging the purchase lists of the product's buyers. Long lists, such
    as those of resellers and crawlers, are aggregated once without a self-join but count in full.
    """
    purchases = events.filter("event_type = 'purchase'")
    product_buyers = materialize(purchases.select("product_id", "user_id").distinct())
    rank_order = [F.desc("weight"), "related_product_id"]
    # Fetch k + 1 results because each product appears in its own buyers' lists.
    candidates = top_k_from_merged_lists(
        product_buyers.toDF("owner", "list"),
        product_buyers.toDF("related_product_id", "list").withColumn(
            "weight", F.lit(1)
        ),
        ["related_product_id"],
        rank_order,
        k + 1,
    )
    related_products = top_k(
        candidates.filter("owner <> related_product_id"), ["owner"], rank_order, k
    )

    buyer_counts = product_buyers.groupBy("product_id").count()
    related_with_counts = skew_join(
        related_products.join(buyer_counts.toDF("owner", "buyers"), "owner"),
        buyer_counts.toDF("related_product_id", "related_buyers"),
        "related_product_id",
    )
    return related_with_counts.selectExpr(
        "owner AS product_id",
        "place",
        "related_product_id",
        "weight AS shared_buyers",
        "buyers",
        "related_buyers",
    )
