"""File names, schemas and field formats of the five raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from shopweave.functions.csv_fields import (
    LETTER_BOOLEAN_FORMAT,
    UTC_SECONDS_FORMAT,
    FieldFormat,
)

Columns = Mapping[str, str]

SUBJECT_FEATURES = (
    "personalization",
    "deadline",
    "emoji",
    "bonuses",
    "discount",
    "saleout",
)
SUBJECT_COLUMNS = {"subject_length": "smallint"} | {
    f"subject_with_{feature}": "boolean" for feature in SUBJECT_FEATURES
}


def to_ddl(columns: Columns) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """Definition of a raw export. Its typed table adds ``line_no``, the source line number."""

    name: str
    csv_file: str
    columns: Columns
    required: tuple[str, ...]
    unchecked: tuple[str, ...] = ()
    notation: FieldFormat = FieldFormat()

    @property
    def table_file(self) -> str:
        return f"raw_{self.name}.parquet"

    @property
    def schema(self) -> str:
        return to_ddl({"line_no": "bigint", **self.columns})

    @property
    def checked(self) -> list[str]:
        """The columns used for cleaning. Invalid values in other columns never reject a line."""
        return [name for name in self.columns if name not in self.unchecked]


MESSAGES = Feed(
    name="messages",
    csv_file="messages.csv",
    columns={
        "id": "bigint",
        "message_id": "string",
        "campaign_id": "bigint",
        "message_type": "string",
        "client_id": "bigint",
        "channel": "string",
        "category": "string",
        "platform": "string",
        "email_provider": "string",
        "stream": "string",
        "date": "date",
        "sent_at": "timestamp_ntz",
        "is_opened": "boolean",
        "opened_first_time_at": "timestamp_ntz",
        "opened_last_time_at": "timestamp_ntz",
        "is_clicked": "boolean",
        "clicked_first_time_at": "timestamp_ntz",
        "clicked_last_time_at": "timestamp_ntz",
        "is_unsubscribed": "boolean",
        "unsubscribed_at": "timestamp_ntz",
        "is_hard_bounced": "boolean",
        "hard_bounced_at": "timestamp_ntz",
        "is_soft_bounced": "boolean",
        "soft_bounced_at": "timestamp_ntz",
        "is_complained": "boolean",
        "complained_at": "timestamp_ntz",
        "is_blocked": "boolean",
        "blocked_at": "timestamp_ntz",
        "is_purchased": "boolean",
        "purchased_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "user_id": "bigint",
        "user_device_id": "smallint",
    },
    required=(
        "message_id",
        "campaign_id",
        "message_type",
        "client_id",
        "channel",
        "sent_at",
        "created_at",
        "updated_at",
        "user_id",
        "user_device_id",
    ),
    unchecked=("id", "category", "stream", "date"),
    notation=LETTER_BOOLEAN_FORMAT,
)

CAMPAIGNS = Feed(
    name="campaigns",
    csv_file="campaigns.csv",
    columns={
        "id": "bigint",
        "campaign_type": "string",
        "channel": "string",
        "topic": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "total_count": "int",
        "ab_test": "boolean",
        "warmup_mode": "boolean",
        "hour_limit": "int",
        **SUBJECT_COLUMNS,
        "is_test": "boolean",
        "position": "smallint",
    },
    required=("id", "campaign_type"),
)

EVENTS = Feed(
    name="events",
    csv_file="events.csv",
    columns={
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "product_id": "bigint",
        "category_id": "bigint",
        "category_code": "string",
        "brand": "string",
        "price": "double",
        "user_id": "bigint",
        "user_session": "string",
    },
    required=("event_time", "event_type", "product_id", "category_id", "user_id"),
    notation=UTC_SECONDS_FORMAT,
)

FIRST_PURCHASES = Feed(
    name="first_purchases",
    csv_file="client_first_purchase_date.csv",
    columns={
        "client_id": "bigint",
        "first_purchase_date": "date",
        "user_id": "bigint",
        "user_device_id": "smallint",
    },
    required=("client_id", "user_id", "user_device_id"),
)

FRIENDS = Feed(
    name="friends",
    csv_file="friends.csv",
    columns={"friend1": "bigint", "friend2": "bigint"},
    required=("friend1", "friend2"),
)

FEEDS = {
    feed.name: feed for feed in (MESSAGES, CAMPAIGNS, EVENTS, FIRST_PURCHASES, FRIENDS)
}

# Unparsed text inputs and the shop's saved searches.
CSV_LINES_SCHEMA = "line_no bigint, feed string, line_text string"
JSON_DOCS_SCHEMA = "line_no bigint, collection_name string, doc_text string"
SEARCH_QUERIES_SCHEMA = "query_id bigint, keywords string"
STOP_WORDS_SCHEMA = "word_id bigint, word string"

# Reruns of bulk campaigns with a holdout group, and the shop's orders during them.
TRIAL_AUDIENCES_SCHEMA = (
    "line_no bigint, campaign_id bigint, user_id bigint,"
    " assigned_at timestamp_ntz, held_out boolean"
)
TRIAL_ORDERS_SCHEMA = "line_no bigint, user_id bigint, ordered_at timestamp_ntz"
