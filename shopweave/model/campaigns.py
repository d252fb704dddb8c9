"""Campaigns: surrogate keys, exclusion rules and detail tables.

A campaign's natural key is its id and type, because ids are not unique across types.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopweave.operators.joins import skew_join
from shopweave.operators.ordered import assign_keys_by_position
from shopweave.operators.ranking import keep_first
from shopweave.sources.schemas import SUBJECT_COLUMNS

BASE_COLUMNS = ("id", "campaign_type", "channel", "topic")

# A campaign is dropped if any condition is true. A null result does not exclude it.
_EXCLUSION_CONDITIONS = (
    "is_test",
    "campaign_type = 'bulk' AND started_at IS NULL",
    "campaign_type = 'bulk' AND warmup_mode AND hour_limit IS NULL",
    "campaign_type = 'trigger' AND position IS NULL",
)


@dataclass(frozen=True)
class CampaignDetailSpec:
    """A column group that applies to some campaigns, with its name in each of the three models."""

    table: str
    field: str
    edge_type: str
    applies: str
    columns: tuple[str, ...]

    def rows(self, campaigns: DataFrame) -> DataFrame:
        """Return the key and detail columns of the campaigns that match ``applies``."""
        return campaigns.filter(self.applies).select("campaign_pk", *self.columns)


BULK = CampaignDetailSpec(
    "campaign_bulks",
    "bulk_details",
    "HAS_BULK_DETAILS",
    applies="campaign_type = 'bulk'",
    columns=(
        "started_at",
        "finished_at",
        "total_count",
        "warmup_mode",
        "hour_limit",
        "ab_test",
    ),
)
SUBJECT = CampaignDetailSpec(
    "campaign_subjects",
    "subject_details",
    "HAS_SUBJECT_DETAILS",
    applies="channel IS NULL OR channel NOT IN ('sms', 'multichannel')",
    columns=tuple(SUBJECT_COLUMNS),
)
TRIGGER = CampaignDetailSpec(
    "campaign_triggers",
    "trigger_details",
    "HAS_TRIGGER_DETAILS",
    applies="campaign_type = 'trigger'",
    columns=("position",),
)
DETAIL_SPECS = (BULK, SUBJECT, TRIGGER)


def fill_default_campaign_flags(campaigns: DataFrame) -> DataFrame:
    """Default three flags to false, since the mailer exports them as null when they are off."""
    return campaigns.fillna(False, ["ab_test", "warmup_mode", "is_test"])


def filter_campaigns(campaigns: DataFrame) -> DataFrame:
    """Drop test campaigns and campaigns missing a field that their type requires."""
    exclusion_sql = " OR ".join(f"({condition})" for condition in _EXCLUSION_CONDITIONS)
    return (
        fill_default_campaign_flags(campaigns)
        .filter(f"({exclusion_sql}) IS NOT TRUE")
        .drop("is_test")
    )


def build_keyed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return valid campaigns with ``campaign_pk``, their 0-based position in the raw input.

    Keys are assigned before filtering, so they stay stable when the exclusion rules change.
    """
    valid_campaigns = filter_campaigns(
        assign_keys_by_position(campaigns, "campaign_pk", start=0)
    )
    detail_columns = (name for spec in DETAIL_SPECS for name in spec.columns)
    return valid_campaigns.select("campaign_pk", *BASE_COLUMNS, *detail_columns)


def select_base_columns(keyed_campaigns: DataFrame) -> DataFrame:
    """Select the columns common to all campaigns."""
    return keyed_campaigns.select("campaign_pk", *BASE_COLUMNS)


def build_campaign_lookup(campaigns: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Build a campaign lookup for sends, with one row per ``campaign_id`` and ``message_type``.

    Campaigns are deduplicated to their first row so that a join never duplicates a send.
    """
    deduplicated_df = keep_first(campaigns, ["id", "campaign_type"], [order_by])
    return deduplicated_df.withColumnsRenamed(
        {"id": "campaign_id", "campaign_type": "message_type"}
    )


def join_valid_campaigns(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join messages to valid raw campaigns, adding ``campaign_type`` and start and finish times."""
    join_keys = ["campaign_id", "message_type"]
    campaign_periods = build_campaign_lookup(filter_campaigns(campaigns)).select(
        *join_keys, "started_at", "finished_at"
    )
    return skew_join(messages, campaign_periods, join_keys).withColumnRenamed(
        "message_type", "campaign_type"
    )
