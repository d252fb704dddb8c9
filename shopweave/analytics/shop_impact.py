"""Impact of messages on shop activity: post-send purchases, revenue and new customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.analytics.attribution import CAMPAIGN_KEY
from shopweave.functions.measures import days, percent
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.ordered import running_max, running_sum
from shopweave.operators.stacking import union_all

_IS_PURCHASE = "event_type = 'purchase'"


def product_purchase_counts(events: DataFrame) -> DataFrame:
    """Count purchase events per product_pk as ``total``."""
    return (
        events.filter(_IS_PURCHASE)
        .groupBy("product_pk")
        .agg(F.count("*").alias("total"))
    )


def post_message_purchases(
    sends: DataFrame,
    client_users: DataFrame,
    events: DataFrame,
    product_key: Sequence[str] = ("product_pk",),
    campaign_id: int | None = None,
) -> DataFrame:
    """Count distinct products bought strictly after the first send, per campaign id and recipient.

    ``client_users`` maps client_id to user_id, and ``product_key`` lists the columns that identify
    a product. A product counts if and only if its last purchase is after the first send. For all
    campaigns, first sends and last purchases are unioned into one timeline per user and counted
    with a reverse running sum, which avoids joining a user's campaigns to their products. For a
    single ``campaign_id``, results are sorted by descending product count.
    """
    purchases = events.filter(_IS_PURCHASE)
    last_purchases = purchases.groupBy("user_id", *product_key).agg(
        F.max("event_time").alias("time")
    )

    if campaign_id is not None:
        first_sends = _first_send_times(
            sends.filter(F.col("campaign_id") == campaign_id), client_users
        )
        post_send_purchases = skew_join(last_purchases, first_sends, "user_id").filter(
            "time > sent_at"
        )
        product_counts = post_send_purchases.groupBy("campaign_id", "user_id").agg(
            F.count("*").alias("purchased_products")
        )
        return product_counts.orderBy(F.desc("purchased_products"), "user_id")

    last_purchases = materialize(last_purchases)
    buyers = last_purchases.select("user_id").distinct()
    first_sends = _first_send_times(sends, skew_join(client_users, buyers, "user_id"))
    timeline = union_all(
        [first_sends.withColumnRenamed("sent_at", "time"), last_purchases]
    )
    is_purchase = F.isnull("campaign_id")
    reverse_time_order = [F.desc("time"), is_purchase, *product_key]
    running_counts = running_sum(
        timeline,
        ["user_id"],
        reverse_time_order,
        is_purchase.cast("int"),
        "purchased_products",
    )
    counts_at_send = running_counts.filter(~is_purchase).select(
        "campaign_id", "user_id", "purchased_products"
    )
    return counts_at_send.filter("purchased_products > 0")


def _first_send_times(sends: DataFrame, client_users: DataFrame) -> DataFrame:
    first_sent_at = F.min("sent_at").alias("sent_at")
    per_client = sends.groupBy("campaign_id", "client_id").agg(first_sent_at)
    user_sends = per_client.join(
        client_users.select("client_id", "user_id"), "client_id"
    )
    return user_sends.groupBy("campaign_id", "user_id").agg(first_sent_at)


def last_message_attribution(
    sends: DataFrame, events: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute purchases, buyers and revenue per campaign using last-touch attribution.

    Each purchase is attributed to the buyer's latest send strictly before it and within the window,
    with ties going to the first exported row. Unattributed purchases are grouped under a null
    campaign. The as-of join forward-fills the latest send along each user's timeline instead of
    joining sends to purchases.
    """
    touch = F.struct(
        "sent_at", F.bitwise_not("line_no").alias("precedence"), *CAMPAIGN_KEY
    )
    purchases = materialize(
        events.filter(_IS_PURCHASE).selectExpr(
            "user_id", "event_time AS time", "line_no", "price"
        )
    )
    # Only sends to buyers are eligible, from one window before their first purchase to their last.
    eligible_ranges = purchases.groupBy("user_id").agg(
        (F.min("time") - days(window_days)).alias("since"), F.max("time").alias("until")
    )
    touches = (
        skew_join(sends, eligible_ranges, "user_id")
        .filter("sent_at >= since AND sent_at < until")
        .select(
            "user_id", F.col("sent_at").alias("time"), "line_no", touch.alias("touch")
        )
    )
    purchases_first_order = ["time", F.isnotnull("touch"), "line_no"]
    timeline = running_max(
        union_all([touches, purchases]),
        ["user_id"],
        purchases_first_order,
        F.col("touch"),
        "latest",
    )

    attributed_touch = F.when(
        F.col("time") <= F.col("latest.sent_at") + days(window_days), F.col("latest")
    )
    per_buyer = (
        timeline.filter("touch IS NULL")
        .groupBy(
            *(attributed_touch[name].alias(name) for name in CAMPAIGN_KEY), "user_id"
        )
        .agg(
            F.count("*").alias("purchases"),
            F.expr("sum(coalesce(price, 0)) AS revenue"),
        )
    )
    return per_buyer.groupBy(*CAMPAIGN_KEY).agg(
        F.sum("purchases").alias("purchases"),
        F.count("*").alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )


def first_purchase_conversion(
    sends: DataFrame, clients: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count clients per campaign who first bought within the window after their first send."""
    first_sends = sends.groupBy(*CAMPAIGN_KEY, "client_id").agg(
        F.min("sent_at").cast("date").alias("contact_day")
    )
    recipients = first_sends.join(
        clients.select("client_id", "first_purchase_date"), "client_id", "left"
    )
    days_to_purchase = F.datediff("first_purchase_date", "contact_day")
    totals = recipients.groupBy(*CAMPAIGN_KEY).agg(
        F.count("*").alias("recipients"),
        F.count_if(days_to_purchase.isNull() | (days_to_purchase >= 0)).alias(
            "prospects"
        ),
        F.count_if(days_to_purchase.between(0, window_days)).alias("won"),
    )
    return totals.withColumn("win_rate", percent(F.col("won"), F.col("prospects")))
