"""Jobs that profile the raw inputs and audit them against the data models' constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.model import campaigns, graph, messages, people, products
from shopweave.model.clean import CleanData
from shopweave.model.constraints import MaxLength, OneOf, Uuid
from shopweave.model.documents import get_collection_builders, product_documents
from shopweave.model.relational import (
    CAMPAIGN_TYPES,
    MAX_CHANNEL_LENGTH,
    TABLES,
    MAX_TYPE_LENGTH,
    get_table_builders,
)
from shopweave.model.shapes import COLLECTION_SCHEMAS, UNIQUE_KEYS
from shopweave.operators.lineage import materialize
from shopweave.operators.stacking import union_with_label, union_all
from shopweave.quality import audits, documents, profiling
from shopweave.sources.raw import RawInputs
from shopweave.sources.schemas import FEEDS, SUBJECT_COLUMNS

# Required columns that can still be null after cleaning. The raw feeds guarantee all the others.
_REQUIRED_COLUMNS_TO_AUDIT = {
    "campaigns": ["channel"],
    "campaign_bulks": ["started_at", "total_count", "warmup_mode", "ab_test"],
    "campaign_subjects": list(SUBJECT_COLUMNS),
    "campaign_triggers": ["position"],
    "message_behaviors": ["happened_first_time"],
    "events": ["user_session", "price"],
    "product_nodes": ["brand"],
}


def raw_profile_report(spark: SparkSession, source: str) -> DataFrame:
    """Check the modelling assumptions against raw campaigns and messages, before any cleaning."""
    raw = RawInputs(spark, source)
    return profiling.profile_raw_data(raw.campaigns, raw.messages)


def profile_csv_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each CSV column's type from its string values, and count type mismatches."""
    raw = RawInputs(spark, source)
    return profiling.infer_column_types(
        {name: raw.csv_fields(feed) for name, feed in FEEDS.items()}
    )


def multi_behavior_messages(spark: SparkSession, source: str) -> DataFrame:
    """List the raw message rows with more than one behaviour."""
    return profiling.find_multi_behavior_messages(RawInputs(spark, source).messages)


def inconsistent_client_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Find the clients whose email provider, stream or platform varies between messages."""
    raw = RawInputs(spark, source)
    return profiling.find_inconsistent_attributes(
        raw.messages, "client_id", profiling.SEND_ATTRIBUTES
    )


def audit_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicates in the raw data that violate a model's primary key or unique index."""
    raw = RawInputs(spark, source)
    duplicate_events = materialize(audits.audit_unique(raw.events, products.EVENT_KEY))
    duplicates_by_rule = {
        "message": audits.audit_unique(
            messages.repair_message_ids(raw.messages), ["message_id"]
        ),
        "event": duplicate_events,
        "event_nulls_distinct": duplicate_events.dropna(subset=products.EVENT_KEY),
        "client": audits.audit_unique(raw.first_purchases, ["client_id"]),
        "friendship": audits.audit_unique(
            people.normalize_pair_order(raw.friends), ["friend1", "friend2"]
        ),
        "campaign": audits.audit_unique(raw.campaigns, ["id", "campaign_type"]),
        "campaign_id": audits.audit_unique(raw.campaigns, ["id"]),
    }
    return union_with_label(duplicates_by_rule, "rule").select(
        "rule", "first_line_no", "last_line_no", "copies"
    )


def audit_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in required columns after cleaning; see ``missing_value_rows``."""
    datasets = _get_audit_datasets(CleanData.read(spark, source))
    null_counts = {
        name: audits.audit_required(df, _REQUIRED_COLUMNS_TO_AUDIT[name])
        for name, (df, _) in datasets.items()
    }
    return union_with_label(null_counts, "dataset")


def missing_value_rows(spark: SparkSession, source: str) -> DataFrame:
    """List each null in a required column of the cleaned data, with its row's natural key."""
    datasets = _get_audit_datasets(CleanData.read(spark, source))
    missing_values = {
        name: audits.find_missing_values(df, key, _REQUIRED_COLUMNS_TO_AUDIT[name])
        for name, (df, key) in datasets.items()
    }
    return union_with_label(missing_values, "dataset")


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count orphan rows and unreferenced parents for the 12 foreign keys; see ``orphan_rows``."""
    return audits.audit_foreign_keys(_build_relational_frames(spark, source), TABLES)


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the primary keys of rows in the relational model whose parent row is missing."""
    return audits.find_orphan_rows(_build_relational_frames(spark, source), TABLES)


def audit_model_rules(spark: SparkSession, source: str) -> DataFrame:
    """Check cleaned data against every key, not-null and format constraint of the three models."""
    data = CleanData.read(spark, source, shared=True)
    builders = {
        "relational": get_table_builders(data),
        "document": get_collection_builders(data),
        "graph": graph.get_graph_builders(data),
    }
    rules = {}
    for name, table in TABLES.items():
        rules["relational", name] = (table.keys, table.required, table.checks)
    for name, schema in COLLECTION_SCHEMAS.items():
        rules["document", name] = ([UNIQUE_KEYS[name]], schema.required)
    for label, key in graph.NODE_KEYS.items():
        rules["graph", label] = (
            [[key]],
            [key, *graph.REQUIRED_PROPERTIES.get(label, ())],
        )

    def audit_dataset(dataset: tuple[str, str]) -> DataFrame:
        model, name = dataset
        df = builders[model][name]()
        counts = audits.audit_rules(
            df, *rules[dataset], nulls_distinct=model == "relational"
        )
        return counts.select(
            F.lit(model).alias("model"), F.lit(name).alias("dataset"), "*"
        )

    return union_all(run_concurrently(spark, rules, audit_dataset).values())


def audit_values_and_formats(spark: SparkSession, source: str) -> DataFrame:
    """List raw values that violate the campaign type, UUID format or length constraints."""
    raw = RawInputs(spark, source)
    campaign_rules = {
        "campaign_type_allowed": OneOf("campaign_type", CAMPAIGN_TYPES),
        "campaign_type_length": MaxLength("campaign_type", MAX_TYPE_LENGTH),
        "campaign_channel_length": MaxLength("channel", MAX_CHANNEL_LENGTH),
    }
    message_rules = {
        "message_type_length": MaxLength("message_type", MAX_TYPE_LENGTH),
        "message_channel_length": MaxLength("channel", MAX_CHANNEL_LENGTH),
        "message_id_uuid": Uuid("message_id"),
    }
    return union_all(
        [
            audits.audit_values(raw.campaigns, campaign_rules),
            audits.audit_values(
                messages.repair_message_ids(raw.messages), message_rules
            ),
            audits.audit_values(
                raw.events, {"user_session_uuid": Uuid("user_session")}
            ),
        ]
    )


def audit_documents(spark: SparkSession, source: str) -> DataFrame:
    """Validate source JSON documents, including nested fields, against their collection schema."""
    return documents.audit_documents(RawInputs(spark, source).json_docs)


def audit_shared_devices(spark: SparkSession, source: str) -> DataFrame:
    """Find the devices listed under more than one user in the source documents."""
    users = RawInputs(spark, source).json_docs.filter("collection_name = 'users'")
    return documents.audit_nested_unique(
        users, "user_id", "devices", ["client_id", "user_device_id"]
    )


def audit_client_owners(spark: SparkSession, source: str) -> DataFrame:
    """Find the clients that the relational and graph models assign to different users."""
    raw = RawInputs(spark, source)
    return audits.find_client_owner_conflicts(raw.messages, raw.first_purchases)


def reconcile_product_codes(spark: SparkSession, source: str) -> DataFrame:
    """Find products whose category code differs between two models, causing search mismatches."""
    data = CleanData.read(spark, source, shared=True)
    return audits.find_product_code_conflicts(
        product_documents(data.cards), products.get_most_frequent_codes(data.listings)
    )


def _get_audit_datasets(data: CleanData) -> dict[str, tuple[DataFrame, list[str]]]:
    """Return each dataset with its natural key, which avoids generating surrogate keys."""
    retained_campaigns = campaigns.filter_campaigns(data.raw.campaigns)
    campaign_key = ["id", "campaign_type"]
    return {
        "campaigns": (retained_campaigns, campaign_key),
        **{
            spec.table: (retained_campaigns.filter(spec.applies), campaign_key)
            for spec in campaigns.DETAIL_SPECS
        },
        "message_behaviors": (
            messages.message_behaviors(data.sends),
            ["message_id", "type"],
        ),
        "events": (data.distinct_events, products.EVENT_KEY),
        "product_nodes": (
            data.raw.events.select(*products.CARD_KEY).distinct(),
            products.CARD_KEY,
        ),
    }


def _build_relational_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    builders = get_table_builders(CleanData.read(spark, source, shared=True))
    return run_concurrently(spark, builders, lambda name: builders[name]())
