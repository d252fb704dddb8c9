"""Bulk import of node and edge files into a stored property graph.

The headers alone determine which datasets are nodes or edges, and which labels an edge connects.
Nodes are stored by label and edges by type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.functions.ids import pack_id
from shopweave.loading.export import find_datasets
from shopweave.loading.tables import CORRUPT_RECORD_COLUMN, load_tables, read_csv
from shopweave.model.constraints import ForeignKey, OneOf, Table
from shopweave.model.graph import HeaderField, parse_header
from shopweave.model.relational import TABLES
from shopweave.operators.stacking import union_all
from shopweave.sources.formats import CSV
from shopweave.sources.store import Snapshot, TableStore

# A property takes the type of the relational column of the same name, defaulting to string.
PROPERTY_TYPES = {
    name: dtype for table in TABLES.values() for name, dtype in table.columns.items()
}


def load_graph(
    spark: SparkSession, export_folder: str, location: str | None = None
) -> Snapshot:
    """Overwrite the stored graph. Duplicate nodes and dangling edges are quarantined.

    Each dataset must be named after its label or edge type.
    """
    datasets = find_datasets(spark, export_folder)
    if not datasets:
        raise FileNotFoundError(f"{export_folder} holds no nodes or edges")
    headers = run_concurrently(
        spark, datasets, lambda name: CSV.reader(spark).load(datasets[name]).columns
    )
    header_fields = {name: parse_header(columns) for name, columns in headers.items()}
    node_schemas = {
        name: _build_node_schema(name, fields)
        for name, fields in header_fields.items()
        if _filter_by_role(fields, "ID")
    }
    edge_schemas = {
        name: _build_edge_schema(name, fields, node_schemas)
        for name, fields in header_fields.items()
        if name not in node_schemas
    }
    tables = node_schemas | edge_schemas

    def read_dataset(name: str) -> DataFrame:
        columns = tables[name].columns
        df = read_csv(
            spark,
            datasets[name],
            dict(zip(headers[name], columns.values(), strict=True)),
        )
        return df.toDF(*columns, CORRUPT_RECORD_COLUMN)

    store = TableStore(spark, location)
    with store.replace() as draft:
        load_tables(draft, tables, {name: read_dataset(name) for name in tables})
        draft.notes["edge_ends"] = {
            name: [[*key.columns, key.parent] for key in table.foreign_keys]
            for name, table in edge_schemas.items()
        }
    return store.snapshot()


def build_edge_coverage_report(graph: Snapshot) -> DataFrame:
    """For each edge type, count the edges and the linked and unlinked start and end nodes."""
    spark = graph.store.spark
    coverage_dfs = []
    for edge_type, ((start_col, start_label), (end_col, end_label)) in graph.notes[
        "edge_ends"
    ].items():
        edge_metadata = {
            "edge_type": edge_type,
            "start_label": start_label,
            "end_label": end_label,
        }
        node_counts = {
            "starts": graph.row_count(start_label),
            "ends": graph.row_count(end_label),
        }
        edges = graph[edge_type].select(start_col, end_col)
        packed_ids = {
            name: pack_id(F.col(name))
            for name, dtype in edges.dtypes
            if dtype == "string"
        }
        endpoints = edges.withColumns(packed_ids).selectExpr(
            f"stack(2, true, `{start_col}`, NULL, false, NULL, `{end_col}`) AS (is_start, start_id, end_id)"
        )
        degrees_df = (
            endpoints.groupBy(*endpoints.columns).count().select("is_start", "count")
        )
        # The placeholder row keeps edge types with no edges in the report.
        placeholder_df = spark.range(1, numPartitions=1).select(
            F.col("id").alias("count")
        )
        constants = {
            name: F.lit(value) for name, value in (edge_metadata | node_counts).items()
        }
        coverage_dfs.append(
            union_all([degrees_df, placeholder_df]).withColumns(constants)
        )
    return (
        union_all(coverage_dfs)
        .groupBy("edge_type", "start_label", "end_label")
        .agg(
            F.expr("sum(IF(is_start, count, 0)) AS edges"),
            F.expr("count_if(is_start) AS start_nodes"),
            F.expr("count_if(NOT is_start) AS end_nodes"),
            F.expr("max(starts) - count_if(is_start) AS unlinked_starts"),
            F.expr("max(ends) - count_if(NOT is_start) AS unlinked_ends"),
        )
    )


def _build_node_schema(label: str, fields: Sequence[HeaderField]) -> Table:
    return Table(
        {field.name: PROPERTY_TYPES.get(field.name, "string") for field in fields},
        primary_key=(_filter_by_role(fields, "ID")[0].name,),
        optional=tuple(field.name for field in _filter_by_role(fields, None)),
        checks=tuple(
            OneOf(field.name, (label,)) for field in _filter_by_role(fields, "LABEL")
        ),
    )


def _build_edge_schema(
    edge_type: str, fields: Sequence[HeaderField], node_schemas: dict[str, Table]
) -> Table:
    endpoints = _filter_by_role(fields, "START_ID") + _filter_by_role(fields, "END_ID")
    if [endpoint.role for endpoint in endpoints] != ["START_ID", "END_ID"]:
        raise ValueError(
            f"{edge_type} needs an :ID heading, or one :START_ID and one :END_ID"
        )
    columns = {field.name: PROPERTY_TYPES.get(field.name, "string") for field in fields}
    foreign_keys = []
    for endpoint in endpoints:
        if endpoint.label not in node_schemas:
            raise ValueError(
                f"{edge_type} refers to the label {endpoint.label!r}, which has no nodes"
            )
        (node_key,) = node_schemas[endpoint.label].primary_key
        columns[endpoint.name] = node_schemas[endpoint.label].columns[node_key]
        foreign_keys.append(ForeignKey(endpoint.label, {endpoint.name: node_key}))
    return Table(
        columns,
        optional=tuple(field.name for field in _filter_by_role(fields, None)),
        checks=tuple(
            OneOf(field.name, (edge_type,)) for field in _filter_by_role(fields, "TYPE")
        ),
        foreign_keys=tuple(foreign_keys),
        sorted_by=(endpoints[0].name,),
    )


def _filter_by_role(
    fields: Sequence[HeaderField], role: str | None
) -> list[HeaderField]:
    return [field for field in fields if field.role == role]
