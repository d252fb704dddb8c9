"""Test that a running stream deletes only the segments it has superseded."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopweave.sources.store import TableStore
from shopweave.streaming.batches import apply_batches


@pytest.mark.parametrize("keep_seconds, left", [(0, 1), (3600, 3)])
def test_stream_expires_only_its_own_superseded_segments(
    spark, tmp_path, keep_seconds, left
):
    input_dir = tmp_path / "inbox"
    store = TableStore(spark, tmp_path / "store")
    input_dir.mkdir()
    for i in range(3):
        pq.write_table(pa.table({"id": [i]}), input_dir / f"{i}.parquet")
    initial_snapshot = store.publish({"total": spark.range(10, 11)})

    def process_batch(draft, batch_df):
        draft.append("log", batch_df)
        draft.write("total", draft["total"].union(batch_df).selectExpr("sum(id) AS id"))

    reader = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
    query = apply_batches(
        reader.parquet(str(input_dir)), store, process_batch, keep_seconds=keep_seconds
    )
    query.awaitTermination()

    snapshot = store.snapshot()
    assert (
        snapshot["total"].first().id == 13
        and initial_snapshot["total"].first().id == 10
    )
    assert sorted(row.id for row in snapshot["log"].collect()) == [0, 1, 2]
    assert [Path(folder).name for folder in store.superseded_folders()] == [
        "total"
    ] * left
