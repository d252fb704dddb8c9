"""The relational model: schemas, constraints and builders for 13 normalised tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shopweave.model import campaigns, messages, products
from shopweave.model.clean import CleanData
from shopweave.model.constraints import ForeignKey, MaxLength, OneOf, Table, Uuid
from shopweave.sources.schemas import SUBJECT_COLUMNS

CAMPAIGN_TYPES = ("bulk", "trigger", "transactional")

# Maximum lengths of type and channel names, in characters.
MAX_TYPE_LENGTH = 52
MAX_CHANNEL_LENGTH = 48

_CAMPAIGN_FOREIGN_KEYS = (ForeignKey("campaigns", {"campaign_pk": "campaign_pk"}),)

TABLES = {
    "users": Table({"user_id": "bigint"}, primary_key=("user_id",)),
    "clients": Table(
        {"client_id": "bigint", "first_purchase_date": "date"},
        primary_key=("client_id",),
        optional=("first_purchase_date",),
    ),
    "friends": Table(
        {"friend1": "bigint", "friend2": "bigint"},
        primary_key=("friend1", "friend2"),
        foreign_keys=(
            ForeignKey("users", {"friend1": "user_id"}),
            ForeignKey("users", {"friend2": "user_id"}),
        ),
    ),
    "products": Table(
        {
            "product_pk": "bigint",
            "product_id": "bigint",
            "category_id": "bigint",
            "category_code": "string",
        },
        primary_key=("product_pk",),
        optional=("category_code",),
        unique=("product_id", "category_id"),
    ),
    "product_cards": Table(
        {"product_card_pk": "bigint", "product_pk": "bigint", "brand": "string"},
        primary_key=("product_card_pk",),
        optional=("brand",),
        unique=("product_pk", "brand"),
        foreign_keys=(ForeignKey("products", {"product_pk": "product_pk"}),),
    ),
    "events": Table(
        {
            "event_id": "bigint",
            "product_card_pk": "bigint",
            "user_id": "bigint",
            "event_time": "timestamp_ntz",
            "event_type": "string",
            "user_session": "string",
            "price": "double",
        },
        primary_key=("event_id",),
        unique=("product_card_pk", "user_id", "event_time"),
        checks=(Uuid("user_session"),),
        foreign_keys=(
            ForeignKey("product_cards", {"product_card_pk": "product_card_pk"}),
            ForeignKey("users", {"user_id": "user_id"}),
        ),
        sorted_by=("event_type", "user_id"),
    ),
    "campaigns": Table(
        {
            "campaign_pk": "bigint",
            "id": "bigint",
            "campaign_type": "string",
            "channel": "string",
            "topic": "string",
        },
        primary_key=("campaign_pk",),
        optional=("topic",),
        unique=("id", "campaign_type"),
        checks=(
            OneOf("campaign_type", CAMPAIGN_TYPES),
            MaxLength("campaign_type", MAX_TYPE_LENGTH),
            MaxLength("channel", MAX_CHANNEL_LENGTH),
        ),
    ),
    "campaign_bulks": Table(
        {
            "campaign_pk": "bigint",
            "started_at": "timestamp_ntz",
            "finished_at": "timestamp_ntz",
            "total_count": "int",
            "warmup_mode": "boolean",
            "hour_limit": "int",
            "ab_test": "boolean",
        },
        primary_key=("campaign_pk",),
        optional=("finished_at", "hour_limit"),
        foreign_keys=_CAMPAIGN_FOREIGN_KEYS,
    ),
    "campaign_subjects": Table(
        {"campaign_pk": "bigint", **SUBJECT_COLUMNS},
        primary_key=("campaign_pk",),
        foreign_keys=_CAMPAIGN_FOREIGN_KEYS,
    ),
    "campaign_triggers": Table(
        {"campaign_pk": "bigint", "position": "smallint"},
        primary_key=("campaign_pk",),
        foreign_keys=_CAMPAIGN_FOREIGN_KEYS,
    ),
    "messages": Table(
        {
            "id": "bigint",
            "campaign_id": "bigint",
            "message_type": "string",
            "channel": "string",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
        },
        primary_key=("id",),
        unique=("campaign_id", "message_type", "channel"),
        checks=(
            MaxLength("message_type", MAX_TYPE_LENGTH),
            MaxLength("channel", MAX_CHANNEL_LENGTH),
        ),
        foreign_keys=(
            ForeignKey(
                "campaigns", {"campaign_id": "id", "message_type": "campaign_type"}
            ),
        ),
    ),
    "message_sent": Table(
        {
            "message_id": "string",
            "id": "bigint",
            "client_id": "bigint",
            "email_provider": "string",
            "platform": "string",
            "sent_at": "timestamp_ntz",
        },
        primary_key=("message_id",),
        optional=("email_provider", "platform"),
        checks=(Uuid("message_id"),),
        foreign_keys=(
            ForeignKey("clients", {"client_id": "client_id"}),
            ForeignKey("messages", {"id": "id"}),
        ),
    ),
    "message_behaviors": Table(
        {
            "message_id": "string",
            "type": "string",
            "happened_first_time": "timestamp_ntz",
            "happened_last_time": "timestamp_ntz",
        },
        primary_key=("message_id", "type"),
        optional=("happened_last_time",),
        foreign_keys=(ForeignKey("message_sent", {"message_id": "message_id"}),),
        sorted_by=("type",),
    ),
}


def get_table_builders(data: CleanData) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per table. Constraints are not enforced here; see ``shopweave.loading``."""
    return {
        "users": lambda: data.users,
        "clients": lambda: data.clients.select("client_id", "first_purchase_date"),
        "friends": lambda: data.friends,
        "products": lambda: data.products,
        "product_cards": lambda: products.product_cards(data.cards, data.products),
        "events": lambda: data.event_facts,
        "campaigns": lambda: campaigns.select_base_columns(data.campaigns),
        "campaign_bulks": lambda: campaigns.BULK.rows(data.campaigns),
        "campaign_subjects": lambda: campaigns.SUBJECT.rows(data.campaigns),
        "campaign_triggers": lambda: campaigns.TRIGGER.rows(data.campaigns),
        "messages": lambda: data.templates,
        "message_sent": lambda: messages.message_sent(data.sends, data.templates),
        "message_behaviors": lambda: messages.message_behaviors(data.sends),
    }
