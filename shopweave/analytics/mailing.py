"""Mailing performance metrics: subject line response rates and deliverability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.measures import percent
from shopweave.model.campaigns import SUBJECT, build_campaign_lookup
from shopweave.model.messages import RESPONSE_TYPES, TEMPLATE_KEY
from shopweave.sources.schemas import SUBJECT_FEATURES

DELIVERY_ISSUES = (
    "hard_bounced",
    "soft_bounced",
    "blocked",
    "complained",
    "unsubscribed",
)


def subject_line_response(sends: DataFrame, valid_campaigns: DataFrame) -> DataFrame:
    """Compute response rates per channel, with and without each subject line feature."""
    campaign_key = ["campaign_id", "message_type"]
    feature_columns = [
        F.col(f"subject_with_{feature}").alias(feature) for feature in SUBJECT_FEATURES
    ]
    features = (
        build_campaign_lookup(valid_campaigns)
        .filter(SUBJECT.applies)
        .unpivot(campaign_key, feature_columns, "feature", "present")
        .filter("present IS NOT NULL")
    )
    per_template = sends.groupBy(*TEMPLATE_KEY).agg(
        F.count("*").alias("sends"),
        *(F.count_if(f"is_{response}").alias(response) for response in RESPONSE_TYPES),
    )
    total_sends = F.sum("sends")
    return (
        per_template.join(features, campaign_key)
        .groupBy("channel", "feature", "present")
        .agg(
            total_sends.alias("sends"),
            percent(F.sum("opened"), total_sends).alias("open_rate"),
            percent(F.sum("clicked"), total_sends).alias("click_rate"),
            percent(F.sum("purchased"), total_sends).alias("purchase_rate"),
        )
    )


def delivery_health(sends: DataFrame) -> DataFrame:
    """Count sends, recipients and delivery issues by week (from Monday), channel and provider."""
    send_date = F.col("sent_at").cast("date")
    week_start = F.date_sub(send_date, F.weekday(send_date)).alias("week_start")
    has_issue = F.expr(" OR ".join(f"is_{issue}" for issue in DELIVERY_ISSUES))
    return sends.groupBy(week_start, "channel", "email_provider").agg(
        F.count("*").alias("sends"),
        F.count_distinct("client_id").alias("recipients"),
        *(F.count_if(f"is_{issue}").alias(issue) for issue in DELIVERY_ISSUES),
        percent(F.count_if(has_issue), F.count("*")).alias("trouble_rate"),
    )
