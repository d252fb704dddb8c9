"""Schemas and unique keys for the document collections."""

from collections.abc import Mapping
from dataclasses import dataclass

from shopweave.sources.schemas import SUBJECT_FEATURES

# Not a standalone collection: holds the overflow from device lists too long for one document.
DEVICE_OVERFLOW_COLLECTION = "more_devices"


@dataclass(frozen=True)
class Shape:
    """An object schema that allows no extra fields. ``listed`` marks a list of such objects."""

    fields: Mapping[str, "str | Shape"]
    required: tuple[str, ...] = ()
    listed: bool = False

    @property
    def nested(self) -> dict[str, "Shape"]:
        return {
            name: dtype
            for name, dtype in self.fields.items()
            if isinstance(dtype, Shape)
        }

    @property
    def kinds(self) -> dict[str, str]:
        """The type name of each field, with 'object' or 'list' for nested fields."""
        nested_types = {
            name: "list" if schema.listed else "object"
            for name, schema in self.nested.items()
        }
        return {**self.fields, **nested_types}

    def scalar_paths(self) -> list[str]:
        """Return the dotted path of every scalar field."""
        return [
            f"{name}.{subpath}" if subpath else name
            for name, dtype in self.fields.items()
            for subpath in (dtype.scalar_paths() if isinstance(dtype, Shape) else [""])
        ]


_DEVICES_SCHEMA = Shape(
    {"client_id": "long", "user_device_id": "int", "first_purchase_date": "date"},
    required=("client_id", "user_device_id"),
    listed=True,
)
_BEHAVIORS_SCHEMA = Shape(
    {"type": "string", "happened_first_time": "time", "happened_last_time": "time"},
    listed=True,
)
_BULK_SCHEMA = Shape(
    {
        "started_at": "time",
        "finished_at": "time",
        "total_count": "int",
        "warmup_mode": "bool",
        "hour_limit": "int",
        "ab_test": "bool",
    }
)
_SUBJECT_SCHEMA = Shape(
    {"subject_length": "int"}
    | {f"subject_with_{feature}": "bool" for feature in SUBJECT_FEATURES}
)

COLLECTION_SCHEMAS = {
    "users": Shape(
        {"user_id": "int", "devices": _DEVICES_SCHEMA}, required=("user_id",)
    ),
    "friends": Shape(
        {"friend1": "int", "friend2": "int"}, required=("friend1", "friend2")
    ),
    "campaigns": Shape(
        {
            "id": "long",
            "campaign_type": "string",
            "channel": "string",
            "topic": "string",
            "bulk_details": _BULK_SCHEMA,
            "subject_details": _SUBJECT_SCHEMA,
            "trigger_details": Shape({"position": "int"}),
        },
        required=("id", "campaign_type", "channel"),
    ),
    "messages": Shape(
        {
            "message_id": "string",
            "campaign_id": "long",
            "message_type": "string",
            "client_id": "long",
            "channel": "string",
            "platform": "string",
            "email_provider": "string",
            "sent_at": "time",
            "created_at": "time",
            "updated_at": "time",
            "behaviors": _BEHAVIORS_SCHEMA,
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
        ),
    ),
    "products": Shape(
        {
            "product_pk": "long",
            "product_id": "int",
            "brand": "string",
            "category_id": "long",
            "category_code": "string",
        },
        required=("product_pk", "product_id", "category_id"),
    ),
    "events": Shape(
        {
            "product_pk": "long",
            "user_id": "int",
            "event_time": "time",
            "event_type": "string",
            "user_session": "string",
            "price": "double",
        },
        required=(
            "product_pk",
            "user_id",
            "event_time",
            "event_type",
            "user_session",
            "price",
        ),
    ),
}

DEVICE_OVERFLOW_SCHEMA = Shape(
    {"user_id": "int", "devices_before": "int", "devices": _DEVICES_SCHEMA}
)

UNIQUE_KEYS = {
    "users": ("user_id",),
    "friends": ("friend1", "friend2"),
    "campaigns": ("id", "campaign_type"),
    "messages": ("message_id",),
    "products": ("product_id", "brand", "category_id"),
    "events": ("event_time", "product_pk", "user_id"),
}
