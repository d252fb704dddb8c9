"""Export the three models as files for other systems, and discover exported datasets."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopweave.concurrency import run_concurrently
from shopweave.model.clean import CleanData
from shopweave.model.documents import get_collection_builders
from shopweave.model.graph import get_graph_builders, with_import_headers
from shopweave.model.relational import TABLES, get_table_builders
from shopweave.operators.stacking import count_rows_per_frame
from shopweave.sources.files import FileSystem
from shopweave.sources.formats import CSV, JSON
from shopweave.sources.schemas import FEEDS
from shopweave.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)


def publish_model(
    data: CleanData, location: str | None, only: Iterable[str] | None = None
) -> Snapshot:
    """Overwrite the relational model at ``location`` with typed Parquet tables.

    Constraints are not validated.
    """
    builders = get_table_builders(data)

    def build_ordered_table(name: str) -> DataFrame:
        return TABLES[name].in_file_order(builders[name]())

    store = TableStore(data.raw.spark, location)
    return store.publish(
        {name: partial(build_ordered_table, name) for name in builders}, only
    )


def write_relational(
    data: CleanData, location: str | None, compress: bool = False
) -> Snapshot:
    """Export the 13 tables as CSV with headers."""
    store = TableStore(data.raw.spark, location, CSV.gzipped() if compress else CSV)
    return store.publish(get_table_builders(data))


def write_documents(
    data: CleanData,
    location: str | None,
    only: Iterable[str] | None = None,
    compress: bool = False,
) -> Snapshot:
    """Export the collections as JSON Lines with ISO timestamps. Null fields are omitted."""
    store = TableStore(data.raw.spark, location, JSON.gzipped() if compress else JSON)
    return store.publish(get_collection_builders(data), only)


def write_graph(
    data: CleanData,
    location: str | None,
    only: Iterable[str] | None = None,
    keep_silent: bool = False,
    compress: bool = False,
) -> Snapshot:
    """Export the nodes and edges as CSV with bulk-import headers."""
    builders = get_graph_builders(data, keep_silent)

    def build_with_headers(name: str) -> DataFrame:
        return with_import_headers(name, builders[name]())

    store = TableStore(data.raw.spark, location, CSV.gzipped() if compress else CSV)
    return store.publish(
        {name: partial(build_with_headers, name) for name in builders}, only
    )


def export_all(
    data: CleanData, folder: str, compress: bool = True
) -> dict[str, Snapshot]:
    """Export all three models concurrently, each to a subfolder named after the model.

    Lines rejected while reading CSV inputs are written to the ``refused`` subfolder. The row count
    of every input and dataset is logged. The files are gzipped unless ``compress`` is False, since
    uncompressed they are many times larger than the inputs.
    """
    spark = data.raw.spark
    writers = {
        "relational": write_relational,
        "document": write_documents,
        "graph": write_graph,
    }
    exports = run_concurrently(
        spark,
        writers,
        lambda model: writers[model](data, f"{folder}/{model}", compress=compress),
    )
    if log.isEnabledFor(logging.INFO):
        input_counts = count_rows_per_frame(
            {feed: getattr(data.raw, feed) for feed in FEEDS}, "feed"
        )
        log.info("raw rows taken in: %s", dict(sorted(input_counts.collect())))
    if data.raw.refused:
        TableStore(spark, f"{folder}/refused").publish(data.raw.refused)
    return exports


def find_datasets(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Return the paths of each dataset in an export folder.

    If this library wrote the folder, the latest export is used. Otherwise, files and subfolders
    are grouped into datasets by the part of their name before the first dot.
    """
    snapshot = TableStore(spark, folder).snapshot()
    if snapshot.version:
        return {name: snapshot.paths(name) for name in snapshot}
    datasets: dict[str, list[str]] = {}
    for child in FileSystem(spark, folder).children(folder):
        datasets.setdefault(child.split(".")[0], []).append(f"{folder}/{child}")
    return datasets
