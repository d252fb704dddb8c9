"""The property graph: one DataFrame per node label and one per edge type.

A node DataFrame starts with its key column, and an edge DataFrame with its two endpoint keys.
Exported headers also encode each column's role, in the format that graph bulk importers expect::

    user_id:ID(user),:LABEL
    user_id:START_ID(user),client_id:END_ID(client),:TYPE
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model import campaigns
from shopweave.model.clean import CleanData
from shopweave.model.documents import rename_card_key_to_product_pk, product_documents
from shopweave.model.messages import TEMPLATE_KEY, with_behaviors
from shopweave.model.products import EVENT_DETAILS
from shopweave.operators.joins import skew_join

# The key column for each node label.
NODE_KEYS = {
    "user": "user_id",
    "client": "client_id",
    "campaign": "campaign_pk",
    "message": "message_id",
    "product": "product_pk",
}

# The start and end node labels for each edge type.
EDGE_ENDPOINTS = {
    "FRIENDSHIP": ("user", "user"),
    "OWNS": ("user", "client"),
    "SENT_TO": ("message", "client"),
    "BELONGS_TO": ("message", "campaign"),
    "DO_BEHAVIOR": ("client", "message"),
    "INTERACTED_WITH": ("user", "product"),
} | {spec.edge_type: ("campaign", "campaign") for spec in campaigns.DETAIL_SPECS}

# The required properties for each node label. Audits report any that are missing.
REQUIRED_PROPERTIES = {
    "campaign": ("campaign_id", "campaign_type", "channel"),
    "message": ("campaign_id", "message_type", "channel"),
    "product": ("product_id", "brand", "category_id"),
}

_HEADER_FIELD_PATTERN = re.compile(
    r"(?P<name>[^:]*)(?::(?P<role>[A-Z_]+)(?:\((?P<label>[^()]+)\))?)?"
)


def build_campaign_nodes(keyed_campaigns: DataFrame) -> DataFrame:
    """Build a node per valid campaign, with its natural id as the ``campaign_id`` property."""
    return campaigns.select_base_columns(keyed_campaigns).withColumnRenamed(
        "id", "campaign_id"
    )


def build_ownership_edges(clients: DataFrame) -> DataFrame:
    """Build edges from each user to each of their clients."""
    return clients.select("user_id", "client_id")


def build_sent_to_edges(sends: DataFrame) -> DataFrame:
    """Build an edge from each message to its recipient client."""
    return sends.select(
        "message_id", "client_id", "email_provider", "platform", "sent_at"
    )


def build_belongs_to_edges(sends: DataFrame, keyed_campaigns: DataFrame) -> DataFrame:
    """Build edges from each message to every valid row of its campaign, with message timestamps."""
    join_keys = ["campaign_id", "message_type"]
    campaign_keys = keyed_campaigns.select("id", "campaign_type", "campaign_pk").toDF(
        *join_keys, "campaign_pk"
    )
    return skew_join(sends, campaign_keys, join_keys).select(
        "message_id", "campaign_pk", "created_at", "updated_at"
    )


def build_behavior_edges(sends: DataFrame, keep_silent: bool = False) -> DataFrame:
    """Build a client-to-message edge per behavior, optionally including sends with no behavior."""
    return with_behaviors(sends, keep_silent=keep_silent).select(
        "client_id", "message_id", "type", "happened_first_time", "happened_last_time"
    )


def build_interaction_edges(events: DataFrame) -> DataFrame:
    """Build a user-to-product edge per shop event."""
    return rename_card_key_to_product_pk(events).select(
        "user_id", "product_pk", *EVENT_DETAILS
    )


def build_campaign_detail_edges(
    keyed_campaigns: DataFrame, spec: campaigns.CampaignDetailSpec
) -> DataFrame:
    """Build campaign self-loops with the detail columns of ``spec`` as edge properties."""
    return spec.rows(keyed_campaigns).selectExpr(
        "campaign_pk AS start_pk", "campaign_pk AS end_pk", *spec.columns
    )


def get_graph_builders(
    data: CleanData, keep_silent: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each node label and edge type."""

    def build_detail_edges(spec: campaigns.CampaignDetailSpec) -> DataFrame:
        return build_campaign_detail_edges(data.campaigns, spec)

    return {
        "user": lambda: data.users,
        "client": lambda: data.clients.select("client_id", "first_purchase_date"),
        "campaign": lambda: build_campaign_nodes(data.campaigns),
        "message": lambda: data.sends.select("message_id", *TEMPLATE_KEY),
        "product": lambda: product_documents(data.cards),
        "FRIENDSHIP": lambda: data.friends,
        "OWNS": lambda: build_ownership_edges(data.clients),
        "SENT_TO": lambda: build_sent_to_edges(data.sends),
        "BELONGS_TO": lambda: build_belongs_to_edges(data.sends, data.campaigns),
        "DO_BEHAVIOR": lambda: build_behavior_edges(data.sends, keep_silent),
        "INTERACTED_WITH": lambda: build_interaction_edges(data.events),
    } | {
        spec.edge_type: partial(build_detail_edges, spec)
        for spec in campaigns.DETAIL_SPECS
    }


def with_import_headers(name: str, df: DataFrame) -> DataFrame:
    """Format nodes or edges for export: add roles to the key headers and a label or type column."""
    if name in EDGE_ENDPOINTS:
        start_key, end_key, *properties = df.columns
        start_label, end_label = EDGE_ENDPOINTS[name]
        headers = [
            f"{start_key}:START_ID({start_label})",
            f"{end_key}:END_ID({end_label})",
            ":TYPE",
        ]
        return df.select(start_key, end_key, F.lit(name), *properties).toDF(
            *headers, *properties
        )
    key, *properties = df.columns
    return df.select(key, F.lit(name), *properties).toDF(
        f"{key}:ID({name})", ":LABEL", *properties
    )


@dataclass(frozen=True)
class HeaderField:
    """One column of an import header. A property has neither a role nor a label."""

    name: str
    role: str | None
    label: str | None


def parse_header(columns: Sequence[str]) -> list[HeaderField]:
    """Parse import header fields. Unnamed fields are named ``label`` or ``edge_type``."""
    fields = []
    for column in columns:
        match = _HEADER_FIELD_PATTERN.fullmatch(column)
        if not match:
            raise ValueError(f"{column!r} is not an import heading")
        role = match["role"]
        name = match["name"] or ("edge_type" if role == "TYPE" else role.lower())
        fields.append(HeaderField(name, role, match["label"]))
    return fields


def without_import_headers(exported_df: DataFrame) -> DataFrame:
    """Restore plain column names on an exported node or edge DataFrame."""
    return exported_df.toDF(
        *(field.name for field in parse_header(exported_df.columns))
    )
