"""Test the write and shuffle footprint of full-model jobs. All rows and IDs are synthetic."""

import gzip
import json
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.functions.ids import pack_id
from shopweave.loading.documents import import_documents
from shopweave.loading.graph import build_edge_coverage_report, load_graph
from shopweave.loading.tables import load_tables, read_csv
from shopweave.model.clean import CleanData
from shopweave.model.constraints import ForeignKey, Table
from shopweave.operators import sieve
from shopweave.plans import loads
from shopweave.plans.stored import relational_campaign_effectiveness
from shopweave.quality.reconciliation import reconcile_stores
from shopweave.session import settings
from shopweave.sources.formats import FileFormat
from shopweave.sources.json_arrays import array_elements
from shopweave.sources.store import TableStore
from tests.support import (
    parse_timestamp,
    make_campaign,
    make_event,
    create_df,
    make_message,
    rows,
    make_uuid,
)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to a table or to scratch space during the test."""
    written_dfs = []
    original_writer = FileFormat.writer

    def record_write(file_format: FileFormat, df: DataFrame):
        written_dfs.append(df)
        return original_writer(file_format, df)

    monkeypatch.setattr(FileFormat, "writer", record_write)
    return written_dfs


def get_shuffled_columns(*dfs: DataFrame) -> set[str]:
    with redirect_stdout(StringIO()) as plans:
        for df in dfs:
            df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans.getvalue())
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def test_import_copies_text_only_for_invalid_or_duplicate_documents(spark, written):
    texts = [json.dumps({"user_id": user_id}) for user_id in [*range(200), 7, "x"]] + [
        "{"
    ]
    input_rows = [(line_no, "users", text) for line_no, text in enumerate(texts)]
    loaded = import_documents(
        create_df(
            spark, "line_no bigint, collection_name string, doc_text string", input_rows
        )
    )
    assert rows(loaded["quarantine"], "line_no", "outcome") == [
        (200, "duplicate"),
        (201, "bad_key"),
        (202, "malformed"),
    ]
    assert rows(loaded["users"], "user_id") == [(user_id,) for user_id in range(200)]
    copied_lines = {
        row for df in written if "doc_text" in df.columns for row in rows(df, "line_no")
    }
    assert copied_lines == {(7,), (200,), (201,), (202,)}
    assert "doc_text" not in get_shuffled_columns(*written)
    assert all(file.endswith(".zstd.parquet") for file in loaded["users"].inputFiles())


@pytest.mark.parametrize("words", [1, 16, 1 << 18])
def test_bloom_filter_split_preserves_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    id_hash = F.xxhash64("id")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(1000), id_hash, spark.range(300).select(id_hash)
    )
    assert unmatched_df.filter("id < 300").isEmpty()
    assert rows(candidates_df.union(unmatched_df)) == rows(spark.range(1000))


def test_pack_id_avoids_collisions(spark):
    uuid = "6a6b6c6d-6162-6364-6566-676869707172"
    raw_ids = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "jklmabcdefghipqr",
        "",
        None,
    ]
    df = create_df(spark, "text string", [(raw_id,) for raw_id in raw_ids])
    packed_ids = dict(rows(df.select("text", F.hex(pack_id(F.col("text"))))))
    assert len(set(packed_ids.values())) == len(raw_ids)
    assert len(bytes.fromhex(packed_ids[uuid])) == 17 and packed_ids[None] is None


def test_reconciliation_handles_different_product_surrogate_keys(
    spark, inputs, tmp_path
):
    source = inputs(
        campaigns=[make_campaign()],
        messages=[make_message(1, opened=parse_timestamp("01-03"))],
        events=[make_event(1, 1), make_event(2, 2)],
    )
    loads.rebuild_and_reconcile_stores(spark, source, str(tmp_path))
    tables, collections, graph = (
        dict(TableStore(spark, tmp_path / model).snapshot())
        for model in ("relational", "document", "graph")
    )
    for store, name in (
        (graph, "product"),
        (graph, "INTERACTED_WITH"),
        (collections, "products"),
    ):
        store[name] = store[name].withColumn("product_pk", 3 - F.col("product_pk"))
    report_df = reconcile_stores(tables, collections, graph)
    assert rows(report_df.filter("entity = 'event'")) == [("event", 2, 2, 2, 0, 4)]


@pytest.mark.parametrize("split_bytes", ["100k", "2m"])
def test_json_array_text_is_written_only_once(spark, tmp_path, written, split_bytes):
    elements = [
        {"n": n, "list": [{"text": '}"\\' * 40}] * (n % 4)} for n in range(9000)
    ]
    elements[5000]["list"] = [{"text": "x" * 1000}] * 1200
    array_json = json.dumps(elements)
    (tmp_path / "a.json").write_text(array_json)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
    }
    with settings(spark, split_conf):
        actual = rows(array_elements(spark, [str(tmp_path)]))
    assert [(line_no, json.loads(text)) for line_no, text in actual] == list(
        enumerate(elements, 1)
    )
    text_dfs = (
        df.select(name) for df in written for name in df.columns if "text" in name
    )
    assert sum(
        len(value) for text_df in text_dfs for (value,) in text_df.collect()
    ) < 1.5 * len(array_json)


def test_full_export_is_gzipped_unless_plain_text_is_set(spark, inputs, tmp_path):
    source = inputs(
        campaigns=[make_campaign()], messages=[make_message(n, n) for n in range(300)]
    )
    loads.clean_and_export_all(spark, source, str(tmp_path / "small"))
    loads.clean_and_export_all(spark, source, str(tmp_path / "plain"), plain_text=True)
    compressed, uncompressed = (
        b"".join(file.read_bytes() for file in (tmp_path / name).rglob("part-*"))
        for name in ("small", "plain")
    )
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert len(compressed) < len(uncompressed) / 3


def test_endpoint_validation_does_not_shuffle_edge_properties(
    spark, tmp_path, written, spread_out
):
    (tmp_path / "note.csv").write_text(
        f"code:ID(note)\n{make_uuid(1)}\n{make_uuid(2)}\nplain\n"
    )
    (tmp_path / "CITES.csv").write_text(
        f"a:START_ID(note),b:END_ID(note),remark\n{make_uuid(1)},plain,x\n{make_uuid(1)},{make_uuid(2)},y\n"
    )
    graph = load_graph(spark, str(tmp_path))
    assert rows(build_edge_coverage_report(graph)) == [
        ("CITES", "note", "note", 2, 1, 2, 2, 1)
    ]
    shuffled_columns = get_shuffled_columns(*written)
    assert shuffled_columns and "remark" not in shuffled_columns


def load_texts(spark, directory, tables: dict[str, Table], **csv_texts: str):
    for name, text in csv_texts.items():
        (directory / name).write_text(text)
    input_dfs = {
        name: read_csv(spark, [f"{directory}/{name}"], tables[name].columns)
        for name in csv_texts
    }
    with TableStore(spark).replace() as loaded:
        load_tables(loaded, tables, input_dfs)
    return loaded


def test_foreign_key_requires_exact_match(spark, tmp_path, spread_out):
    uuid = "6a6b6c6d-6162-6364-6566-676869707172"
    columns = {"id": "int", "code": "string"}
    foreign_keys = (ForeignKey("parents", {"code": "code"}),)
    tables = {
        "parents": Table(columns, optional=("code",), unique=("code",)),
        "children": Table(columns, optional=("code",), foreign_keys=foreign_keys),
    }
    parents_csv = f"id,code\n1,{uuid}\n2,\n"
    children_csv = f'{parents_csv}3,{uuid.upper()}\n4,""\n5,\n'
    loaded = load_texts(
        spark, tmp_path, tables, parents=parents_csv, children=children_csv
    )
    assert rows(loaded["children"]) == [(1, uuid)]
    assert rows(loaded["children_quarantine"], "id", "reason") == [
        (child_id, "no parent in parents") for child_id in (2, 3, 4, 5)
    ]


def test_relational_report_does_not_shuffle_string_ids(
    spark, inputs, tmp_path, written, spread_out
):
    messages = [
        make_message(1, 1, purchased=parse_timestamp("01-03")),
        make_message(2, 2, opened=parse_timestamp("01-03")),
    ]
    loads.load_relational_model(
        spark, inputs(campaigns=[make_campaign()], messages=messages), str(tmp_path)
    )
    written.clear()
    report_df = relational_campaign_effectiveness(spark, str(tmp_path))
    assert rows(report_df) == [(1, "transactional", 2, 1, 1, 0, 50.0)]
    shuffled_columns = get_shuffled_columns(*written)
    assert "client_id" in shuffled_columns and "message_id" not in shuffled_columns


def test_table_without_duplicate_keys_is_written_only_once(spark, tmp_path, written):
    columns = {"id": "int", "seat": "int"}
    tables = {"guests": Table(columns, ("id",), optional=("seat",), unique=("seat",))}
    loaded = load_texts(spark, tmp_path, tables, guests="id,seat\n1,2\n2,1\n3,\n4,\n")
    assert rows(loaded["guests"]) == [(1, 2), (2, 1), (3, None), (4, None)]
    assert len(written) == 1


def test_publish_copies_only_duplicate_messages(spark, inputs, tmp_path, written):
    messages = [make_message(n, platform="first") for n in range(200)]
    duplicates = [
        make_message(7, platform="later"),
        make_message(7, opened=parse_timestamp("01-03")),
    ]
    events = [
        make_event(1, 1),
        make_event(1, 1, kind="cart"),
        make_event(1, 1, kind="purchase", brand="b"),
    ]
    loads.publish_model(
        spark, inputs(messages=messages + duplicates, events=events), str(tmp_path)
    )
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert rows(snapshot["message_sent"], "platform") == [("first",)] * 200
    assert snapshot["message_behaviors"].isEmpty()
    assert rows(snapshot["events"], "event_id", "event_type") == [
        (1, "view"),
        (2, "purchase"),
    ]

    written.clear()
    assert (
        CleanData.read(
            spark, inputs(messages=messages + duplicates), shared=True
        ).sends.count()
        == 200
    )
    copied_ids = [rows(df, "message_id") for df in written if "platform" in df.columns]
    assert copied_ids == [[(make_uuid(7),)]]
