"""Jobs that export property graph datasets as bulk-import CSV and return them as read back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.loading.export import write_graph
from shopweave.model.campaigns import DETAIL_SPECS
from shopweave.model.clean import CleanData
from shopweave.model.graph import NODE_KEYS, without_import_headers
from shopweave.model.people import build_friend_edges
from shopweave.operators.stacking import union_all
from shopweave.sources.scratch import frees_scratch


@frees_scratch
def graph_nodes(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the user, client, campaign, message and product nodes, and return their union."""

    def with_string_node_id(nodes: DataFrame) -> DataFrame:
        key_column = nodes.columns[0]
        return nodes.withColumn("node_id", F.col(key_column).cast("string")).drop(
            key_column
        )

    return union_all(
        map(
            with_string_node_id,
            _export_graph_datasets(spark, source, location, list(NODE_KEYS)),
        )
    ).select(
        "label",
        "node_id",
        "first_purchase_date",
        "campaign_id",
        "campaign_type",
        "message_type",
        "channel",
        "topic",
        "product_id",
        "brand",
        "category_id",
        "category_code",
    )


@frees_scratch
def sent_to_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the edges from each message to its client."""
    return union_all(_export_graph_datasets(spark, source, location, ["SENT_TO"]))


@frees_scratch
def belongs_to_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the edges from each message to its campaign, for retained campaigns only."""
    return union_all(_export_graph_datasets(spark, source, location, ["BELONGS_TO"]))


@frees_scratch
def behavior_edges(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    keep_silent: bool = False,
) -> DataFrame:
    """Export client-to-message edges. ``keep_silent`` includes messages with no engagement."""
    return union_all(
        _export_graph_datasets(spark, source, location, ["DO_BEHAVIOR"], keep_silent)
    )


@frees_scratch
def interaction_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the edges from users to products, one per shop event."""
    return union_all(
        _export_graph_datasets(spark, source, location, ["INTERACTED_WITH"])
    )


@frees_scratch
def ownership_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the edges from users to their clients."""
    return union_all(_export_graph_datasets(spark, source, location, ["OWNS"]))


@frees_scratch
def campaign_detail_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export the self-loops that store the bulk, subject and trigger details of campaigns."""
    return union_all(
        _export_graph_datasets(
            spark, source, location, [spec.edge_type for spec in DETAIL_SPECS]
        )
    )


@frees_scratch
def friendship_edges(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Export each friendship once and return both directions, flagging the stored one."""
    edges = build_friend_edges(
        union_all(_export_graph_datasets(spark, source, location, ["FRIENDSHIP"]))
    )
    return edges.selectExpr(
        "*", "'FRIENDSHIP' AS edge_type", "user_id <= friend_id AS stored"
    )


def _export_graph_datasets(
    spark: SparkSession,
    source: str,
    location: str | None,
    names: Sequence[str],
    keep_silent: bool = False,
) -> list[DataFrame]:
    exported = write_graph(CleanData.read(spark, source), location, names, keep_silent)
    return [without_import_headers(exported[name]) for name in names]
