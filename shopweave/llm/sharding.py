"""Route queries to the shards of an index that is too large to broadcast."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopweave.llm.runtime import configure_session
from shopweave.operators.lineage import materialize


def shard_count(num_items: int, items_per_shard: int) -> int:
    """Return the shard count (at least one) needed to average at most ``items_per_shard``."""
    return max(1, -(-num_items // items_per_shard))


def visit_shards(
    shards: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    queries_per_task: int,
    query_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup shards with their queries and call ``query_func(shard, query_batch)`` on each group.

    ``keys`` identifies the shard in both DataFrames, and each shard must have a bounded size. Hot
    shards are replicated so that each call gets at most roughly ``queries_per_task`` queries.
    Identical query rows go to the same call. Shards without queries are not read into Python.
    ``queries`` is evaluated twice.
    """
    spark = shards.sparkSession
    configure_session(spark)
    num_replicas = F.ceil(F.count("*") / queries_per_task).alias("copies")
    replica_counts = materialize(queries.groupBy(*keys).agg(num_replicas))
    replicated_shards = shards.join(replica_counts, list(keys)).select(
        *shards.columns, F.explode(F.expr("sequence(0L, copies - 1)")).alias("copy")
    )
    salted_queries = queries.join(replica_counts, list(keys)).select(
        *queries.columns, F.pmod(F.xxhash64(*queries.columns), "copies").alias("copy")
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def query_shard(shard: pa.Table, query_batch: pa.Table) -> pa.Table:
        if len(shard) and len(query_batch):
            return query_func(shard, query_batch).cast(arrow_schema)
        return arrow_schema.empty_table()

    left, right = (
        df.toDF(*df.columns).groupBy(*keys, "copy")
        for df in (replicated_shards, salted_queries)
    )
    return left.cogroup(right).applyInArrow(query_shard, schema)
