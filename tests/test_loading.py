"""Test full loads, cascading deletes and incremental merges. Invalid files are synthetic."""

import pytest

from shopweave.loading import increments
from shopweave.loading.deletion import cascade_delete
from shopweave.loading.graph import build_edge_coverage_report, load_graph
from shopweave.loading.tables import load_relational, load_tables, read_csv
from shopweave.model.constraints import ForeignKey, MaxLength, Table
from shopweave.sources.raw import RawInputs
from shopweave.sources.store import TableStore
from tests.support import make_event, create_df, rows

PARENT_CHILD_TABLES = {
    "parents": Table(
        {"id": "int", "name": "string"},
        primary_key=("id",),
        optional=("name",),
        unique=("name",),
        checks=(MaxLength("name", 3),),
    ),
    "children": Table(
        {"id": "int", "parent": "int"},
        primary_key=("id",),
        foreign_keys=(ForeignKey("parents", {"parent": "id"}),),
    ),
    "toys": Table(
        {"id": "int", "child": "int"},
        primary_key=("id",),
        foreign_keys=(ForeignKey("children", {"child": "id"}),),
    ),
}


def write_files(directory, **csv_texts):
    for name, text in csv_texts.items():
        (directory / f"{name}.csv").write_text(text)
    return str(directory)


def test_constraint_violations_are_quarantined_with_reason_and_cascade(spark, tmp_path):
    write_files(
        tmp_path,
        parents='id,name\n1,long\n1,a\n1,b\n2,a\n3,\n4,\n5,""\nx,c\n,d\n6,long\n',
        children="id,parent\n1,1\n2,6\n3,9\n",
        toys="id,child\n1,1\n2,2\n",
    )
    input_dfs = {
        name: read_csv(
            spark, [f"{tmp_path}/{name}.csv"], PARENT_CHILD_TABLES[name].columns
        )
        for name in PARENT_CHILD_TABLES
    }
    with TableStore(spark).replace() as loaded:
        load_tables(loaded, PARENT_CHILD_TABLES, input_dfs)

    assert rows(loaded["parents"]) == [(1, "a"), (3, None), (4, None), (5, "")]
    assert rows(loaded["parents_quarantine"], "id", "name", "reason") == [
        (1, "b", "repeated id"),
        (1, "long", "name fails the length check"),
        (2, "a", "repeated name"),
        (6, "long", "name fails the length check"),
        (None, "c", "unreadable"),
        (None, "d", "missing id"),
    ]
    assert rows(loaded["children"]) == rows(loaded["toys"]) == [(1, 1)]
    assert rows(loaded["toys_quarantine"], "id", "reason") == [
        (2, "no parent in children")
    ]


def test_incomplete_export_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="clients"):
        load_relational(spark, write_files(tmp_path, users="user_id\n1\n"))


def test_load_graph_infers_schema_from_headers(spark, tmp_path):
    graph_dir = write_files(
        tmp_path,
        user="user_id:ID(user),:LABEL\n1,user\n1,user\n2,user\n3,robot\n",
        shop="city,code:ID(shop)\nOslo,1\n,01\n",
        VISITED=":TYPE,to:END_ID(shop),price,by:START_ID(user)\n"
        "VISITED,01,2.5,1\nVISITED,01,,1\nVISITED,2,,1\nVISITED,1,,3\n",
        KNOWS="a:START_ID(user),b:END_ID(user)\n",
    )
    graph = load_graph(spark, graph_dir)
    assert rows(graph["VISITED"], "by", "to", "price") == [
        (1, "01", 2.5),
        (1, "01", None),
    ]
    assert rows(graph["user_quarantine"], "reason") == [
        ("label fails the allowed check",),
        ("repeated user_id",),
    ]
    assert rows(graph["VISITED_quarantine"], "reason") == [
        ("no parent in shop",),
        ("no parent in user",),
    ]
    assert rows(build_edge_coverage_report(graph)) == [
        ("KNOWS", "user", "user", 0, 0, 0, 2, 2),
        ("VISITED", "user", "shop", 2, 1, 1, 1, 1),
    ]


def test_edge_file_without_endpoint_node_file_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="'user'"):
        load_graph(
            spark, write_files(tmp_path, KNOWS="a:START_ID(user),b:END_ID(user)\n")
        )


def test_delete_cascades_only_to_descendants_and_is_idempotent(spark):
    store = TableStore(spark)
    store.publish(
        {
            "parents": create_df(
                spark, "id int, name string", [(1, "a"), (2, "b"), (3, None)]
            ),
            "children": create_df(
                spark, "id int, parent int", [(1, 1), (2, 2), (3, 2), (4, 99)]
            ),
            "toys": create_df(
                spark, "id int, child int", [(1, 1), (2, 2), (3, 3), (4, 4)]
            ),
        }
    )
    delete_criteria = {
        "parents": "name = 'a'",
        "children": create_df(spark, "id int", [(1,), (2,), (2,)]),
    }
    snapshot = cascade_delete(store, delete_criteria, PARENT_CHILD_TABLES)
    assert rows(snapshot["parents"], "id") == [(2,), (3,)]
    assert (
        rows(snapshot["children"], "id") == rows(snapshot["toys"], "id") == [(3,), (4,)]
    )
    assert (
        cascade_delete(store, delete_criteria, PARENT_CHILD_TABLES).version
        == snapshot.version
    )
    with pytest.raises(ValueError, match="pets"):
        cascade_delete(store, {"pets": "true"}, PARENT_CHILD_TABLES)


def test_incremental_merge_preserves_keys_and_is_atomic(spark, inputs, monkeypatch):
    def make_batch(*events):
        return RawInputs(spark, inputs(events=list(events))).events

    store = TableStore(spark)
    initial = increments.merge_events(
        store, make_batch(make_event(product_id=9), make_event(product_id=5))
    )
    batch_df = make_batch(
        make_event(product_id=7),
        make_event(product_id=5, kind="purchase"),
        make_event(product_id=5, time="01-06", kind="cart"),
        make_event(product_id=5, time="01-06"),
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(increments, "event_facts", raise_interrupted)
        increments.merge_events(store, batch_df)
    assert store.snapshot().version == initial.version

    merged = increments.merge_events(store, batch_df)
    assert rows(merged["events"], "event_id", "product_card_pk", "event_type") == [
        (1, 1, "view"),
        (2, 2, "view"),
        (3, 3, "view"),
        (4, 2, "cart"),
    ]
    report_df = increments.build_growth_report(initial, merged).drop(
        "category_id", "brand"
    )
    assert rows(report_df) == [
        (1, 9, False, 1, 1),
        (2, 5, False, 1, 2),
        (3, 7, True, 0, 1),
    ]
    assert increments.merge_events(store, batch_df).version == merged.version
    assert increments.merge_events(store, make_batch()).version == merged.version
