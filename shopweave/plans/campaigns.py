"""Campaign analysis jobs that read directly from a folder of raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from shopweave.analytics import (
    attribution,
    cohorts,
    mailing,
    shop_impact,
    sketches,
    trials,
)
from shopweave.analytics.attribution import AttributionWindow
from shopweave.concurrency import run_concurrently
from shopweave.model import documents, people
from shopweave.model.campaigns import filter_campaigns
from shopweave.model.clean import CleanData
from shopweave.model.messages import RESPONSE_TYPES, with_behaviors
from shopweave.model.products import CARD_KEY, with_card_key
from shopweave.operators.stacking import union_with_label
from shopweave.plans.defaults import CAMPAIGN_ID, TOP_K, WINDOW_DAYS
from shopweave.sources.raw import RawInputs
from shopweave.sources.store import TableStore


def campaign_effectiveness(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top campaigns by conversion, with reach, engagement, buyers and buying friends.

    Campaigns that share an id also share activity; ``campaign_scorecard`` scores them separately.
    """
    data = CleanData.read(spark, source)
    scores = attribution.campaign_scores(
        _get_campaign_responses(data),
        data.friends,
        AttributionWindow(as_of, window_days),
    )
    return attribution.top_campaigns(scores, k)


def campaign_scorecard(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Compute each campaign's reach, engagement, buyers and conversion from its own sends only."""
    data = CleanData.read(spark, source)
    window = AttributionWindow(as_of, window_days)
    return attribution.campaign_scores(
        _get_campaign_responses(data), data.friends, window, strict_type=True
    )


def campaign_interactions(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Return the behaviours within both the attribution window and the campaign's active period."""
    responses = with_behaviors(CleanData.read(spark, source).campaign_sends)
    return attribution.campaign_interactions(
        responses, AttributionWindow(as_of, window_days)
    )


def purchasing_users(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Return the users with a purchase attributed to each campaign, across their devices."""
    return _buyers(CleanData.read(spark, source), AttributionWindow(as_of, window_days))


def friend_purchases(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Return buyers whose friend with a lower user id also bought under the same campaign id."""
    data = CleanData.read(spark, source)
    return attribution.friend_purchases(
        _buyers(data, AttributionWindow(as_of, window_days)), data.friends
    )


def friend_buyer_lift(
    spark: SparkSession,
    source: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Compare conversion per campaign between recipients with and without a friend who bought."""
    data = CleanData.read(spark, source)
    responses = with_behaviors(data.campaign_sends, ["purchased"], keep_silent=True)
    return attribution.friend_buyer_lift(
        responses, data.friends, AttributionWindow(as_of, window_days)
    )


def social_purchase_cohorts(
    spark: SparkSession, source: str, k: int = TOP_K
) -> DataFrame:
    """Return the top campaigns, counting only buyers with a friend who also bought."""
    data = CleanData.read(spark, source)
    campaigns = documents.build_campaign_documents(filter_campaigns(data.raw.campaigns))
    scores = cohorts.social_purchase_cohorts(
        documents.build_message_documents(data.sends), campaigns, data.friends
    )
    return attribution.top_campaigns(scores, k)


def product_purchase_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count shop purchases per product."""
    return shop_impact.product_purchase_counts(
        documents.rename_card_key_to_product_pk(CleanData.read(spark, source).events)
    )


def post_message_purchases(
    spark: SparkSession, source: str, campaign_id: int | None = None
) -> DataFrame:
    """Count the distinct products bought after a message, per campaign id and recipient."""
    data = CleanData.read(spark, source)
    return _get_post_message_purchases(data, data.distinct_events, campaign_id)


def analyze_campaigns(
    spark: SparkSession,
    source: str,
    campaign_id: int = CAMPAIGN_ID,
    as_of: str | None = None,
) -> dict[str, DataFrame]:
    """Return the three sections of ``campaign_analysis_report``, each with its own schema."""
    data = CleanData.read(spark, source)
    window = AttributionWindow(as_of, WINDOW_DAYS)
    sections = {
        "effectiveness": lambda: attribution.top_campaigns(
            attribution.campaign_scores(
                _get_campaign_responses(data), data.friends, window
            ),
            TOP_K,
        ),
        "product_purchases": lambda: shop_impact.product_purchase_counts(
            documents.rename_card_key_to_product_pk(
                with_card_key(data.purchases, data.cards)
            )
        ),
        "post_message": lambda: _get_post_message_purchases(
            data, data.purchases, campaign_id
        ),
    }
    return run_concurrently(spark, sections, lambda name: sections[name]())


def campaign_analysis_report(
    spark: SparkSession,
    source: str,
    campaign_id: int = CAMPAIGN_ID,
    as_of: str | None = None,
) -> DataFrame:
    """Report top campaigns, purchases per product, and one campaign's post-message purchases."""
    results = analyze_campaigns(spark, source, campaign_id, as_of)
    columns = {
        "effectiveness": [
            "campaign_id AS item_id",
            "campaign_type",
            "users_purchased AS total",
            "conversion_rate",
        ],
        "product_purchases": ["product_pk AS item_id", "total"],
        "post_message": ["user_id AS item_id", "purchased_products AS total"],
    }
    return union_with_label(
        {name: results[name].selectExpr(*columns[name]) for name in results}, "section"
    )


def last_message_attribution(
    spark: SparkSession, source: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute purchases and revenue per campaign using last-touch message attribution."""
    data = CleanData.read(spark, source)
    return shop_impact.last_message_attribution(
        data.campaign_sends, data.distinct_events, window_days
    )


def first_purchase_conversion(
    spark: SparkSession, source: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each campaign's conversion among clients with no previous purchase."""
    data = CleanData.read(spark, source)
    purchase_dates = people.get_first_row_per_client(
        data.raw.first_purchases, "first_purchase_date"
    )
    return shop_impact.first_purchase_conversion(
        data.campaign_sends, purchase_dates, window_days
    )


def campaign_holdout_lift(
    spark: SparkSession, source: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate incremental buyers per campaign by comparing its audience with its holdout group."""
    raw = RawInputs(spark, source)
    outcomes = trials.trial_outcomes(raw.trial_audiences, raw.trial_orders, window_days)
    return trials.holdout_lift(outcomes)


def subject_line_response(spark: SparkSession, source: str) -> DataFrame:
    """Compare open, click and purchase rates with and without each subject feature, per channel."""
    data = CleanData.read(spark, source)
    return mailing.subject_line_response(
        data.sends, filter_campaigns(data.raw.campaigns)
    )


def delivery_health(spark: SparkSession, source: str) -> DataFrame:
    """Report bounces, blocks, complaints and unsubscribes by week, channel and email provider."""
    return mailing.delivery_health(CleanData.read(spark, source).sends)


def approx_campaign_reach(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write daily reach sketches and estimate unique clients per campaign, per type and overall."""
    with TableStore(spark, location).update() as transaction:
        transaction.write(
            "daily_reach",
            sketches.daily_reach_summaries(RawInputs(spark, source).messages),
        )
    return sketches.campaign_reach(transaction["daily_reach"])


def approx_response_delays(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how long clients take to open, click and buy, to choose the attribution window."""
    return sketches.response_delays(CleanData.read(spark, source).sends)


def _get_campaign_responses(data: CleanData) -> DataFrame:
    return with_behaviors(data.campaign_sends, RESPONSE_TYPES, keep_silent=True)


def _buyers(data: CleanData, window: AttributionWindow) -> DataFrame:
    purchases = with_behaviors(data.campaign_sends, ["purchased"])
    return attribution.purchasing_users(
        attribution.campaign_interactions(purchases, window)
    )


def _get_post_message_purchases(
    data: CleanData, events: DataFrame, campaign_id: int | None
) -> DataFrame:
    messaged_clients = people.get_messaged_clients(data.raw.messages)
    return shop_impact.post_message_purchases(
        data.campaign_sends, messaged_clients, events, CARD_KEY, campaign_id
    )
