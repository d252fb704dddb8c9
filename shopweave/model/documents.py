"""The document model: six collections in which children are embedded in their parents."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.model.campaigns import BASE_COLUMNS, DETAIL_SPECS
from shopweave.model.clean import CleanData
from shopweave.model.messages import get_behavior_time_exprs, get_behavior_types
from shopweave.model.products import EVENT_DETAILS
from shopweave.model.shapes import DEVICE_OVERFLOW_COLLECTION

_DEVICE_FIELDS = ("client_id", "user_device_id", "first_purchase_date")
_MESSAGE_FIELDS = (
    "message_id",
    "campaign_id",
    "message_type",
    "client_id",
    "channel",
    "platform",
    "email_provider",
    "sent_at",
    "created_at",
    "updated_at",
)


def build_message_documents(sends: DataFrame) -> DataFrame:
    """Build one document per send, with ``behaviors`` sorted by time (nulls last), then by type.

    The array is built from the send's own columns, so nesting needs no aggregation or join.
    """

    def build_sortable_entry_sql(behavior_type: str) -> str:
        first_time, last_time = get_behavior_time_exprs(sends, behavior_type)
        time_fields = (
            f"{first_time} AS happened_first_time, {last_time} AS happened_last_time"
        )
        sort_key = f"{first_time} IS NULL AS undated, {first_time} AS time"
        entry = f"struct('{behavior_type}' AS type, {time_fields}) AS entry"
        return f"IF(is_{behavior_type}, struct({sort_key}, {entry}), NULL)"

    entries = F.array(
        *(
            F.expr(build_sortable_entry_sql(behavior_type))
            for behavior_type in get_behavior_types(sends)
        )
    )
    return sends.select(
        *_MESSAGE_FIELDS,
        F.sort_array(F.array_compact(entries))["entry"].alias("behaviors"),
    )


def build_campaign_documents(valid_campaigns: DataFrame) -> DataFrame:
    """Build one document per valid campaign, with the sub-documents for its type and channel."""
    detail_structs = (
        F.when(F.expr(spec.applies), F.struct(*spec.columns)).alias(spec.field)
        for spec in DETAIL_SPECS
    )
    return valid_campaigns.select(*BASE_COLUMNS, *detail_structs)


def build_user_documents(
    users: DataFrame, clients: DataFrame, overflow_clients: DataFrame | None = None
) -> DataFrame:
    """Build one document per user, with a possibly empty ``devices`` array sorted by client id.

    The array has one entry per distinct client, regardless of how many messages it received.
    ``overflow_clients`` exceed the document limit and are left to ``build_overflow_documents``.
    """
    if overflow_clients is not None:
        clients = clients.join(overflow_clients, "client_id", "left_anti")
    device = F.struct(*_DEVICE_FIELDS).alias("device")
    user_devices = clients.select("user_id", device).unionByName(
        users, allowMissingColumns=True
    )
    return user_devices.groupBy("user_id").agg(
        F.sort_array(F.collect_list("device")).alias("devices")
    )


def build_overflow_documents(
    overflow_clients: DataFrame, devices_per_document: int
) -> DataFrame:
    """Split each user's overflow ``devices`` into documents, each at offset ``devices_before``."""
    offset = F.expr(
        f"int((slot - 1) DIV {devices_per_document} * {devices_per_document}) AS devices_before"
    )
    devices = F.sort_array(F.collect_list(F.struct(*_DEVICE_FIELDS))).alias("devices")
    return overflow_clients.groupBy("user_id", offset).agg(devices)


def flatten_user_devices(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten user documents and any overflow documents with ``explode_array_field``."""
    devices = explode_array_field(collections["users"], "devices")
    if DEVICE_OVERFLOW_COLLECTION not in collections:
        return devices
    overflow_devices = explode_array_field(
        collections[DEVICE_OVERFLOW_COLLECTION], "devices"
    )
    overflow_devices = overflow_devices.withColumn(
        "slot", F.expr("int(slot + devices_before)")
    )
    return devices.unionByName(overflow_devices.select(*devices.columns))


def product_documents(cards: DataFrame) -> DataFrame:
    """Build one product document per card, keyed by ``product_pk``."""
    return rename_card_key_to_product_pk(cards).select(
        "product_pk", "product_id", "brand", "category_id", "category_code"
    )


def build_event_documents(events: DataFrame) -> DataFrame:
    """Build one document per event, with a reference to its product document."""
    return rename_card_key_to_product_pk(events).select(
        "product_pk", "user_id", *EVENT_DETAILS
    )


def rename_card_key_to_product_pk(df: DataFrame) -> DataFrame:
    """Replace ``product_pk`` with the card key, as the document and graph models expect."""
    return df.drop("product_pk").withColumnRenamed("product_card_pk", "product_pk")


def get_collection_builders(
    data: CleanData,
) -> dict[str, Callable[[], DataFrame | None]]:
    """Return a builder per collection. The overflow builder returns None if no user needs it."""

    def build_device_overflow() -> DataFrame | None:
        if data.surplus_clients is None:
            return None
        return build_overflow_documents(data.surplus_clients, data.devices_per_document)

    return {
        "users": lambda: build_user_documents(
            data.users, data.clients, data.surplus_clients
        ),
        DEVICE_OVERFLOW_COLLECTION: build_device_overflow,
        "friends": lambda: data.friends,
        "campaigns": lambda: build_campaign_documents(data.campaigns),
        "messages": lambda: build_message_documents(data.sends),
        "products": lambda: product_documents(data.cards),
        "events": lambda: build_event_documents(data.events),
    }


def explode_array_field(documents: DataFrame, field: str) -> DataFrame:
    """Explode an array field into one row per element, with its 1-based position as ``slot``.

    A document with an empty array produces one row with slot 0.
    """
    key, *other_columns = (name for name in documents.columns if name != field)
    exploded_df = documents.selectExpr(
        "*", f"posexplode_outer({field}) AS (_index, _entry)"
    )
    return exploded_df.selectExpr(
        key, "coalesce(_index + 1, 0) AS slot", *other_columns, "_entry.*"
    )


def flatten_campaigns(documents: DataFrame) -> DataFrame:
    """Flatten campaign documents, adding a presence flag for each sub-document."""
    detail_fields = ("bulk_details", "trigger_details", "subject_details")
    presence_flags = (f"{field} IS NOT NULL AS has_{field}" for field in detail_fields)
    return documents.selectExpr(
        *BASE_COLUMNS, *presence_flags, *(f"{spec.field}.*" for spec in DETAIL_SPECS)
    )
