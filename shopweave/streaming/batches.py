"""Stream incoming files and apply each micro-batch to stored tables exactly once.

Exports can contain duplicates that arrive arbitrarily late and out of order, so these jobs do not
use watermarks or drop late data.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopweave.session import is_local
from shopweave.sources.schemas import Feed
from shopweave.sources.scratch import scratch_scope
from shopweave.sources.store import Draft, SegmentExpiry, TableStore

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, input_dir: str, feed: Feed, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a feed's typed Parquet files, reading about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(feed.schema).options(
        maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
    )
    return reader.parquet(input_dir)


def apply_batches(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
    keep_seconds: float = 6 * 3600,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits its writes.

    The query polls for new files every ``trigger_interval``. If unset, it processes the available
    data and stops. The checkpoint is kept in the store, and each commit records its batch ID, so
    replaying a batch after a crash is idempotent.

    Segments that this query writes and later compacts are deleted ``keep_seconds`` after
    compaction, so readers must finish with their snapshots within that retention period.
    """
    expiry = SegmentExpiry(keep_seconds)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.update() as draft:
            if batch_id > draft.notes.get("batch_id", -1):
                process_batch(draft, batch_df)
                draft.notes["batch_id"] = batch_id
            else:
                # A replayed batch must still be executed to update the query's state store.
                batch_df.write.format("noop").mode("append").save()
        expiry.committed(draft)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=store.path("_progress"))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and 200 state stores are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
