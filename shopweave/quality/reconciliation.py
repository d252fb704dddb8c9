"""Post-load completeness checks and reconciliation of the relational, document and graph stores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.ids import pack_id
from shopweave.loading.document_values import PARSED_COLUMN
from shopweave.model.documents import (
    rename_card_key_to_product_pk,
    flatten_user_devices,
)
from shopweave.model.people import normalize_pair_order
from shopweave.model.products import CARD_KEY, EVENT_KEY
from shopweave.model.shapes import DEVICE_OVERFLOW_COLLECTION, COLLECTION_SCHEMAS
from shopweave.operators.joins import skew_join
from shopweave.operators.stacking import (
    count_rows_per_frame,
    union_with_label,
    union_all,
)

Store = Mapping[str, DataFrame]

# The natural key of each entity, independent of store-specific surrogate keys.
ENTITY_KEYS = {
    "user": ["user_id"],
    "client": ["client_id"],
    "friendship": ["friend1", "friend2"],
    "campaign": ["id", "campaign_type"],
    "message": ["message_id"],
    "behavior": ["message_id", "type"],
    "product": CARD_KEY,
    "event": EVENT_KEY,
}


def reconcile_stores(tables: Store, collections: Store, graph: Store) -> DataFrame:
    """Count each entity's distinct natural keys in each store, in all three and in any of them.

    Keys are unioned and aggregated per entity, which avoids joining the stores to each other.
    """
    stores = {
        "in_relational": _get_relational_entities(tables),
        "in_document": _get_document_entities(collections),
        "in_graph": _get_graph_entities(graph),
    }

    def reconcile_entity(entity: str) -> DataFrame:
        keys = ENTITY_KEYS[entity]
        presence = (
            _get_event_presence(stores)
            if entity == "event"
            else _get_key_presence(stores, entity, keys)
        )
        return presence.agg(
            *(F.count_if(name).alias(name) for name in stores),
            F.count_if(F.least(*stores)).alias("in_all"),
            F.count("*").alias("in_any"),
        )

    return union_with_label(
        {entity: reconcile_entity(entity) for entity in ENTITY_KEYS}, "entity"
    )


def profile_fields(collections: Store) -> DataFrame:
    """Return document, non-null and distinct counts per collection and declared scalar field."""
    value_counts = union_with_label(
        {name: _count_field_values(collections, name) for name in COLLECTION_SCHEMAS},
        "collection_name",
    )
    group_keys = ["collection_name", "path"]
    paths = F.coalesce(
        *(
            F.when(
                F.col(group_keys[0]) == name,
                F.lit(COLLECTION_SCHEMAS[name].scalar_paths()),
            )
            for name in COLLECTION_SCHEMAS
        )
    )
    counts_by_path = value_counts.select(
        group_keys[0], paths[F.col("place")].alias("path"), "count"
    )

    document_counts = count_rows_per_frame(
        {name: collections[name] for name in COLLECTION_SCHEMAS},
        group_keys[0],
        "documents",
    )
    declared_fields = document_counts.withColumn("path", F.explode(paths))
    return (
        union_all([declared_fields, counts_by_path])
        .groupBy(*group_keys)
        .agg(
            F.max("documents").alias("documents"),
            F.expr("nvl(sum(count), 0) AS filled_values"),
            F.count("count").alias("distinct_values"),
        )
    )


def _get_key_presence(
    stores: Mapping[str, Store], entity: str, keys: list[str]
) -> DataFrame:
    """Return one row per entity key, with a presence flag for each store."""
    columns = [
        pack_id(F.col(name)).alias(name) if name == "message_id" else name
        for name in keys
    ]
    store_keys = union_with_label(
        {name: stores[name][entity].select(*columns) for name in stores}, "store"
    )
    presence_flags = (F.bool_or(F.col("store") == name).alias(name) for name in stores)
    return store_keys.groupBy(*keys).agg(*presence_flags)


def _get_event_presence(stores: Mapping[str, Store]) -> DataFrame:
    """Return presence flags for events, resolving each store's own product surrogate keys.

    Events are deduplicated across stores before the product lookup.
    """
    events = _get_key_presence(stores, "event", ["event_time", "user_id", "product_pk"])
    products = _get_key_presence(
        stores, "product", ["product_pk", *CARD_KEY]
    ).withColumnsRenamed({name: f"product_{name}" for name in stores})
    resolved_events = skew_join(events, products, "product_pk").withColumns(
        {name: F.col(name) & F.col(f"product_{name}") for name in stores}
    )
    presence_flags = (F.bool_or(name).alias(name) for name in stores)
    return (
        resolved_events.filter(F.greatest(*stores))
        .groupBy(*EVENT_KEY)
        .agg(*presence_flags)
    )


def _count_field_values(collections: Store, name: str) -> DataFrame:
    """Return the field index (``place``) and ``count`` per distinct value of each scalar field."""
    schema = COLLECTION_SCHEMAS[name]
    documents = collections[name]
    if name == "users" and DEVICE_OVERFLOW_COLLECTION in collections:
        documents = union_all(
            [documents, collections[DEVICE_OVERFLOW_COLLECTION].select("devices")]
        )

    def build_stack_row(index: int, path: str) -> str:
        in_array = schema.kinds[path.split(".")[0]] == "list"
        return (
            f"{index}, CAST({path if in_array else f'array({path})'} AS array<string>)"
        )

    stack_rows = [
        build_stack_row(index, path) for index, path in enumerate(schema.scalar_paths())
    ]
    unpivoted = documents.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, values)"
    )
    values = unpivoted.selectExpr("place", "explode(values) AS value").filter(
        "value IS NOT NULL"
    )
    return (
        values.groupBy("place", pack_id(F.col("value")))
        .count()
        .select("place", "count")
    )


def _get_relational_entities(tables: Store) -> Store:
    cards = rename_card_key_to_product_pk(
        tables["product_cards"].join(tables["products"], "product_pk")
    )
    return {
        "user": tables["users"],
        "client": tables["clients"],
        "friendship": normalize_pair_order(tables["friends"]),
        "campaign": tables["campaigns"],
        "message": tables["message_sent"],
        "behavior": tables["message_behaviors"],
        "product": cards,
        "event": rename_card_key_to_product_pk(tables["events"]),
    }


def _get_document_entities(collections: Store) -> Store:
    events = collections["events"].withColumn(
        "event_time", F.col(f"event_time{PARSED_COLUMN}")
    )
    return {
        "user": collections["users"],
        "client": flatten_user_devices(collections).filter("slot > 0"),
        "friendship": normalize_pair_order(collections["friends"]),
        "campaign": collections["campaigns"],
        "message": collections["messages"],
        "behavior": collections["messages"].select("message_id", F.inline("behaviors")),
        "product": collections["products"],
        "event": events,
    }


def _get_graph_entities(graph: Store) -> Store:
    return {
        "user": graph["user"],
        "client": graph["client"],
        "friendship": normalize_pair_order(graph["FRIENDSHIP"]),
        "campaign": graph["campaign"].withColumnRenamed("campaign_id", "id"),
        "message": graph["message"],
        "behavior": graph["DO_BEHAVIOR"],
        "product": graph["product"],
        "event": graph["INTERACTED_WITH"],
    }
