"""Jobs that build individual tables of the relational model from a folder of raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.loading.export import publish_model
from shopweave.model import campaigns, messages
from shopweave.model.clean import CleanData
from shopweave.model.products import EVENT_KEY
from shopweave.operators.stacking import count_rows_per_frame, union_with_label
from shopweave.sources.raw import RawInputs
from shopweave.sources.scratch import frees_scratch
from shopweave.sources.store import TableStore


def clean_messages(spark: SparkSession, source: str) -> DataFrame:
    """Repair message ids and deduplicate, keeping each message's first row and raw row count."""
    return messages.deduplicate_sends_with_counts(
        RawInputs(spark, source).messages
    ).select(
        "message_id",
        "line_no",
        "copies",
        *messages.TEMPLATE_KEY,
        "client_id",
        "user_id",
        "platform",
        "email_provider",
        "sent_at",
        *(f"is_{response_type}" for response_type in messages.RESPONSE_TYPES),
        "created_at",
        "updated_at",
    )


def filter_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Assign surrogate keys, fill in default flags, and drop test and incomplete campaigns."""
    return CleanData.read(spark, source).campaigns


@frees_scratch
def split_campaign_tables(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the campaign table and its three detail tables, and return their union."""
    table_names = ["campaigns", *(spec.table for spec in campaigns.DETAIL_SPECS)]
    tables = publish_model(CleanData.read(spark, source), location, only=table_names)
    return union_with_label({name: tables[name] for name in table_names}, "table_name")


@frees_scratch
def message_templates(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the ``messages`` table: one template per campaign and channel, with a surrogate key."""
    return _table(spark, source, location, "messages")


@frees_scratch
def message_sent(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the send fact table: one row per message, referencing its template and client."""
    return _table(spark, source, location, "message_sent")


@frees_scratch
def message_behaviors(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Unpivot the behaviour flag columns and write one row per message and behaviour."""
    return _table(spark, source, location, "message_behaviors")


@frees_scratch
def product_catalog(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the products found in the events, each with its most frequent category code."""
    return _table(spark, source, location, "products")


@frees_scratch
def product_cards(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write one product card per product and brand, with a surrogate key."""
    return _table(spark, source, location, "product_cards", shared=True)


@frees_scratch
def event_facts(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the deduplicated event fact table, with product card keys and consecutive ids."""
    return _table(spark, source, location, "events")


@frees_scratch
def client_registry(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write clients from messages and first purchases, with user, first purchase and origin."""
    with TableStore(spark, location).update() as transaction:
        transaction.write("clients", CleanData.read(spark, source).clients)
    return transaction["clients"]


@frees_scratch
def user_registry(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write the distinct user ids from messages, events, first purchases and friendships."""
    return _table(spark, source, location, "users")


@frees_scratch
def canonical_friends(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Write deduplicated friendships, with the smaller user id first."""
    return _table(spark, source, location, "friends")


def stage_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the input, dropped and output row counts of each cleaning stage."""
    data = CleanData.read(spark, source)
    raw = data.raw
    outputs = {
        "messages": messages.repair_message_ids(
            raw.messages.select("message_id")
        ).distinct(),
        "campaigns": campaigns.filter_campaigns(raw.campaigns),
        "events": raw.events.select(*EVENT_KEY).distinct(),
        "first_purchases": raw.first_purchases.select("client_id").distinct(),
        "friends": data.friends,
    }
    rows_in = count_rows_per_frame(
        {stage: getattr(raw, stage) for stage in outputs}, "stage", "rows_in"
    )
    return rows_in.join(
        count_rows_per_frame(outputs, "stage", "rows_out"), "stage"
    ).select(
        "stage",
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        "rows_out",
    )


def _table(
    spark: SparkSession,
    source: str,
    location: str | None,
    name: str,
    shared: bool = False,
) -> DataFrame:
    return publish_model(CleanData.read(spark, source, shared), location, only=[name])[
        name
    ]
