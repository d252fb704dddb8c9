"""Jobs that rebuild or modify an entire data model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.loading import deletion, documents, export, graph, increments, tables
from shopweave.model.clean import CleanData
from shopweave.model.relational import TABLES
from shopweave.model.shapes import DEVICE_OVERFLOW_COLLECTION
from shopweave.operators.stacking import count_rows_per_frame, union_with_label
from shopweave.plans.defaults import TOP_K, WINDOW_DAYS
from shopweave.plans.stored import relational_campaign_effectiveness
from shopweave.quality import reconciliation
from shopweave.sources.raw import RawInputs
from shopweave.sources.schemas import FEEDS
from shopweave.sources.scratch import frees_scratch, new_scratch_path, scratch_scope
from shopweave.sources.store import Snapshot, TableStore


@frees_scratch
def clean_and_export_all(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    plain_text: bool = False,
) -> DataFrame:
    """Clean the five inputs into relational, document and graph exports, and return row counts."""
    data = CleanData.read(spark, source, shared=True)
    return _build_export_report(
        export.export_all(data, location, compress=not plain_text)
    )


@frees_scratch
def clean_csv_delivery(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    plain_text: bool = False,
) -> DataFrame:
    """Clean five raw CSV files into the three exports, and return input and output row counts.

    Rejected records are quarantined with their reasons in the ``refused`` subdirectory.
    """
    raw = RawInputs(spark, source, from_csv=True)
    exports = export.export_all(
        CleanData(raw, shared=True), location, compress=not plain_text
    )
    accepted_counts = count_rows_per_frame(
        {feed: getattr(raw, feed) for feed in FEEDS}, "dataset"
    )
    input_counts = TableStore(spark, f"{location}/intake").publish(
        {"accepted": accepted_counts}
    )["accepted"]
    return _build_export_report(exports).unionByName(
        union_with_label({"input": input_counts}, "model")
    )


@frees_scratch
def publish_model(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Clean the five inputs and publish the 13 tables directly, without enforcing constraints."""
    snapshot = export.publish_model(
        CleanData.read(spark, source, shared=True), location
    )
    return count_rows_per_frame(snapshot, "table_name")


@frees_scratch
def load_relational_export(
    spark: SparkSession, export_folder: str, location: str | None = None
) -> DataFrame:
    """Load a relational CSV export, enforcing constraints, and count loaded and rejected rows."""
    return tables.build_load_report(
        tables.load_relational(spark, export_folder, location), list(TABLES)
    )


@frees_scratch
def load_document_export(
    spark: SparkSession,
    export_folder: str,
    location: str | None = None,
    json_array: bool = False,
) -> DataFrame:
    """Import a JSON directory into the six collections, and return each document's outcome."""
    return documents.load_documents(spark, export_folder, location, json_array)[
        documents.OUTCOMES
    ]


@frees_scratch
def import_document_arrays(
    spark: SparkSession, export_folder: str, location: str | None = None
) -> DataFrame:
    """Import JSON array files of any size, and count the stored values of every schema field."""
    snapshot = documents.load_documents(spark, export_folder, location, json_array=True)
    return reconciliation.profile_fields(snapshot)


@frees_scratch
def load_graph_export(
    spark: SparkSession, export_folder: str, location: str | None = None
) -> DataFrame:
    """Import node and edge files into the graph store, and report coverage per edge type."""
    return graph.build_edge_coverage_report(
        graph.load_graph(spark, export_folder, location)
    )


@frees_scratch
def load_relational_model(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Clean the inputs, export the 13 tables as CSV and load them with constraints enforced."""
    data = CleanData.read(spark, source, shared=True)
    exported = export.write_relational(data, None, compress=True)
    return load_relational_export(spark, exported.store.location, location)


@frees_scratch
def load_document_store(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Import the source JSON documents, rejecting malformed documents and duplicate keys."""
    snapshot = documents.import_documents(RawInputs(spark, source).json_docs, location)
    return snapshot[documents.OUTCOMES]


@frees_scratch
def load_property_graph(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Clean the inputs, export nodes and edges as CSV and import them into the graph store."""
    data = CleanData.read(spark, source, shared=True, event_ids=False)
    exported = export.write_graph(data, None, compress=True)
    return load_graph_export(spark, exported.store.location, location)


def checked_campaign_effectiveness(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Load the 13 tables, enforcing constraints, and report top campaigns from the loaded rows."""
    location = location or new_scratch_path(spark, "tables")
    load_relational_model(spark, source, location)
    return relational_campaign_effectiveness(spark, location, window_days, as_of, k)


@frees_scratch
def rebuild_and_reconcile_stores(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Rebuild the three stores from one export, and count the entities that match across them.

    The export is written to the ``export`` subdirectory, and each store to a subdirectory named
    after its model. Each step cleans up its scratch tables as soon as it finishes.
    """
    with scratch_scope(spark):
        export.export_all(
            CleanData.read(spark, source, shared=True), f"{location}/export"
        )
    loaders = {
        "relational": tables.load_relational,
        "document": documents.load_documents,
        "graph": graph.load_graph,
    }

    def load_store(model: str) -> Snapshot:
        with scratch_scope(spark):
            return loaders[model](
                spark, f"{location}/export/{model}", f"{location}/{model}"
            )

    return reconciliation.reconcile_stores(
        *run_concurrently(spark, loaders, load_store).values()
    )


@frees_scratch
def merge_event_delivery(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Merge a shop event batch into the product card and event tables, and return row counts."""
    merged = increments.merge_events(
        TableStore(spark, location), RawInputs(spark, source).events
    )
    return count_rows_per_frame(merged, "table_name")


def delete_rows(
    spark: SparkSession, model: str, table: str, condition: str
) -> DataFrame:
    """Delete rows matching a SQL condition from a stored table, cascading to dependent rows."""
    store = TableStore(spark, model)
    return _build_deletion_report(
        store.snapshot(), deletion.cascade_delete(store, {table: condition})
    )


@frees_scratch
def cascade_delete(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    retired_channel: str = "sms",
) -> DataFrame:
    """Publish the model, then cascade-delete selected campaigns, clients, users and products.

    Deletes the retired channel's campaigns, uncategorised products, clients that complained about
    a message, and the users who own those clients.
    """
    data = CleanData.read(spark, source, shared=True)
    before = export.publish_model(data, location)
    clients_with_complaints = (
        data.sends.filter("is_complained").select("client_id").distinct()
    )
    delete_criteria = {
        "campaigns": F.col("channel") == retired_channel,
        "clients": clients_with_complaints,
        "users": data.clients.join(clients_with_complaints, "client_id").select(
            "user_id"
        ),
        "products": "category_code IS NULL",
    }
    return _build_deletion_report(
        before, deletion.cascade_delete(before.store, delete_criteria)
    )


def _build_export_report(exports: dict[str, Snapshot]) -> DataFrame:
    counts = {
        model: count_rows_per_frame(datasets, "dataset")
        for model, datasets in exports.items()
    }
    return union_with_label(counts, "model").filter(
        F.col("dataset") != DEVICE_OVERFLOW_COLLECTION
    )


def _build_deletion_report(before: Snapshot, after: Snapshot) -> DataFrame:
    counts_before, counts_after = (
        count_rows_per_frame(
            {name: snapshot[name] for name in TABLES}, "table_name", count_column
        )
        for snapshot, count_column in ((before, "rows_before"), (after, "rows_after"))
    )
    return counts_before.join(counts_after, "table_name").selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )
