"""Tests for versioned tables, file formats and scratch space."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.operators.lineage import IterationCheckpointer, materialize
from shopweave.plans import cleaning
from shopweave.sources.formats import FORMATS
from shopweave.sources.scratch import (
    get_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from shopweave.sources.store import TableStore
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import create_df, sort_rows, rows


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("name", FORMATS)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, name):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
        None,
    ]
    doubles = [0.1, 1e-300, float("inf"), -0.0, None]
    records = [
        (
            text,
            2**63 - 1 - i,
            timestamps[i % 4],
            date(1582, 10, 10),
            doubles[i % 5],
            text,
        )
        for i, text in enumerate([None, *EDGE_CASE_STRINGS])
    ]
    df = create_df(
        spark,
        "first string, id bigint, time timestamp_ntz, day date, price double, last string",
        records,
    )
    snapshot = TableStore(spark, tmp_path, FORMATS[name]).publish(
        {"values": df, "none": df.limit(0)}
    )
    assert sort_rows(
        tuple(row.values()) for row in snapshot["values"].toArrow().to_pylist()
    ) == sort_rows(records)
    assert rows(snapshot["none"]) == []
    assert snapshot["none"].dtypes == df.dtypes


def test_failed_publish_is_atomic_and_retry_needs_no_cleanup(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    first = store.publish(
        {"a": spark.range(1), "b": spark.range(1), "old": spark.range(1)}
    )
    failing_df = spark.range(2).filter(F.assert_true(F.col("id") == 0).isNull())
    with pytest.raises(PySparkException):
        store.publish({"a": spark.range(2), "b": failing_df})
    assert {name: df.count() for name, df in store.snapshot().items()} == {
        "a": 1,
        "b": 1,
        "old": 1,
    }

    second = store.publish({"a": spark.range(2), "b": spark.range(2)})
    assert {name: df.count() for name, df in store.snapshot().items()} == {
        "a": 2,
        "b": 2,
    }
    assert first["a"].count() == 1
    superseded = store.superseded_folders()
    assert [Path(folder).name for folder in superseded] == ["a", "b", "old", "a", "b"]
    assert not {*second.paths("a"), *second.paths("b")} & set(superseded)


def test_folders_still_in_use_are_not_superseded(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.replace() as draft:
        draft.write("replaced", spark.range(1))
        draft.write_checked(
            "checked",
            spark.range(2).selectExpr("id", "IF(id = 0, NULL, 'odd') AS reason"),
            ["id"],
        )
        Path(draft.new_artifact("model")).mkdir()
    store.publish({"replaced": spark.range(2)}, only=["replaced"])
    assert store.superseded_folders() == draft.paths("replaced")


def test_update_preserves_other_tables_and_skips_empty_commits(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with store.update() as draft:
        draft.append("a", spark.range(5, 7))
    with store.update():
        pass
    snapshot = store.snapshot()
    snapshot.register_views("stored_")
    assert snapshot.version == 2
    assert snapshot.row_count("a") == 3
    assert rows(spark.sql("SELECT * FROM stored_a EXCEPT SELECT * FROM stored_b")) == [
        (5,),
        (6,),
    ]


def test_snapshot_returns_latest_version(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for version in range(1, 11):
        with store.update() as draft:
            draft.notes["version"] = version
        assert store.snapshot().notes == {"version": version}


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileExistsError), store.replace() as slow_draft:
        slow_draft.notes["writer"] = "slow"
        with store.replace() as quick_draft:
            quick_draft.notes["writer"] = "quick"
    assert store.snapshot().notes == {"writer": "quick"}


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark, [1], lambda _: get_input_files(materialize(spark.range(3)))
        )[1]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in unscoped_files + scoped_files
    )
    assert all(path.exists() for path in unscoped_files)
    assert not any(path.exists() for path in scoped_files)


def test_job_deletes_scratch_tables_after_writing_result(spark, awkward_dir, tmp_path):
    scratch_dir = Path(get_scratch_folder(spark))
    initial_paths = set(scratch_dir.iterdir())
    events_df = cleaning.event_facts(spark, awkward_dir, str(tmp_path))
    assert set(scratch_dir.iterdir()) == initial_paths and events_df.count() > 0


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df, _ = checkpointer.save(spark.range(4))
    second_df, match_count = checkpointer.save(
        first_df.selectExpr("id + 1 AS id"), F.col("id") > 2
    )
    assert (second_df.count(), match_count) == (4, 2)
    assert not any(path.exists() for path in get_input_files(first_df))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
