"""Test document imports and audits against a Python reference. Invalid documents are synthetic."""

import json
import random
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shopweave.loading.documents import load_documents
from shopweave.model.shapes import COLLECTION_SCHEMAS, UNIQUE_KEYS, Shape
from shopweave.plans import loads, quality
from shopweave.session import settings
from shopweave.sources.json_arrays import array_elements
from shopweave.sources.store import TableStore
from tests.support import rows, write_inputs

EDGE_CASE_DOCUMENTS = [
    ("Users", '{"user_id": 1}'),
    ("users.devices", '{"client_id": 1}'),
    ("users", '{"user_id": 1} trailing'),
    ("users", "{}"),
    ("users", '{"User_id": 1, "": 2, "a.b": {"c": 3}}'),
    ("users", '{"user_id": 2147483648, "devices": {"client_id": "x"}}'),
    (
        "users",
        '{"user_id": 1.0, "devices": [null, 1, [], {}, {"client_id": 1e3, "user_device_id": 1}]}',
    ),
    (
        "users",
        '{"user_id": 2, "devices": [{"client_id": 5, "user_device_id": 1},'
        ' {"client_id": 6, "user_device_id": 1}]}',
    ),
    ("users", '{"user_id": 2, "devices": [{"client_id": 6, "user_device_id": 1}]}'),
    (
        "users",
        '{"\\u0075ser_id": 3, "devices": [7, {"user_device_id": 1, "client_id": 5, "x": 0}]}',
    ),
    (
        "campaigns",
        '{"id": 1, "campaign_type": "é", "channel": null, "bulk_details": [],'
        ' "trigger_details": {"position": true}}',
    ),
    ("campaigns", '{"id": 1, "campaign_type": "\\u00e9", "subject_details": null}'),
    ("products", '{"product_id": 1, "category_id": 2}'),
    ("products", '{"product_id": 1, "category_id": 2, "brand": null}'),
    ("products", '{"product_id": 1, "category_id": 2, "brand": "null"}'),
    ("products", '{"product_id": 1, "category_id": 2, "brand": 0}'),
    ("friends", '{"friend1": 1, "friend2": 23}'),
    ("friends", '{"friend1": 12, "friend2": 3}'),
    ("friends", '{"friend2": 1, "friend1": 23}'),
    ("events", '{"product_pk": 1, "user_id": 1, "event_time": "soon", "price": 1e400}'),
]


@pytest.fixture(scope="module")
def documents(data_dir):
    base_docs = (
        pq.read_table(data_dir / "sf0.01" / "json_docs.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    return base_docs + [
        {"line_no": line_no, "collection_name": name, "doc_text": text}
        for line_no, (name, text) in enumerate(EDGE_CASE_DOCUMENTS, 10**9)
    ]


@pytest.fixture(scope="module")
def source(documents, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("documents"), json_docs=documents)


def parse_documents(documents):
    for row in documents:
        try:
            doc = json.loads(row["doc_text"])
        except ValueError:
            doc = None
        is_well_formed = (
            isinstance(doc, dict) and row["collection_name"] in COLLECTION_SCHEMAS
        )
        yield row["line_no"], row["collection_name"], doc if is_well_formed else None


def matches_type(type_name: str, value) -> bool:
    if bits := {"int": 31, "long": 63}.get(type_name):
        return type(value) is int and -(2**bits) <= value < 2**bits
    return type(value) in {"double": (int, float), "bool": (bool,)}.get(
        type_name, (str,)
    )


def find_schema_violations(
    value, schema: str | Shape, path: str, in_list: bool = False
):
    if isinstance(schema, str):
        if not matches_type(schema, value):
            yield path, "type"
    elif not isinstance(value, list if schema.listed and not in_list else dict):
        yield path, "type"
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from find_schema_violations(
                element, schema, f"{path}[{index}]", in_list=True
            )
    else:
        for name in {*value, *schema.required}:
            field_path = f"{path}.{name}" if path else name
            if name in value and name in schema.fields:
                yield from find_schema_violations(
                    value[name], schema.fields[name], field_path
                )
            else:
                yield field_path, "extra" if name in value else "missing"


def test_schema_audit_matches_reference(spark, source, documents):
    expected = [
        (line_no, name, *violation)
        for line_no, name, doc in parse_documents(documents)
        for violation in (
            [("$", "malformed")]
            if doc is None
            else find_schema_violations(doc, COLLECTION_SCHEMAS[name], "")
        )
    ]
    assert rows(quality.audit_documents(spark, source)) == sorted(expected)


def test_shared_device_audit_matches_reference(spark, source, documents):
    users_by_device = defaultdict(set)
    for _, name, doc in parse_documents(documents):
        if name == "users" and doc and matches_type("long", doc.get("user_id")):
            for device in (
                doc["devices"] if isinstance(doc.get("devices"), list) else []
            ):
                key = (
                    (device.get("client_id"), device.get("user_device_id"))
                    if isinstance(device, dict)
                    else [None]
                )
                if all(matches_type("long", part) for part in key):
                    users_by_device[key].add(doc["user_id"])
    expected = [
        (*key, len(users), min(users), max(users))
        for key, users in users_by_device.items()
        if len(users) > 1
    ]
    assert (5, 1, 2, 2, 3) in expected
    assert rows(quality.audit_shared_devices(spark, source)) == sorted(expected)


def test_import_outcomes_and_stored_collections(spark, source, documents, tmp_path):
    def is_valid_key_field(field, value):
        is_string = field in ("campaign_type", "message_id", "brand", "event_time")
        return matches_type("string" if is_string else "long", value) or (
            field,
            value,
        ) == ("brand", None)

    expected, seen_keys = [], defaultdict(set)
    for line_no, name, doc in parse_documents(documents):
        outcome = "malformed"
        if doc is not None:
            key = tuple((field, doc.get(field)) for field in UNIQUE_KEYS[name])
            outcome = "bad_key"
            if all(is_valid_key_field(*part) for part in key):
                outcome = "duplicate" if key in seen_keys[name] else "loaded"
                seen_keys[name].add(key)
        expected.append((line_no, name, outcome))

    assert rows(loads.load_document_store(spark, source, str(tmp_path))) == expected
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert rows(snapshot["quarantine"].drop("doc_text")) == [
        row for row in expected if row[2] != "loaded"
    ]
    for name in COLLECTION_SCHEMAS:
        keys = rows(snapshot[name], *UNIQUE_KEYS[name])
        assert {
            tuple(zip(UNIQUE_KEYS[name], key, strict=True)) for key in keys
        } == seen_keys[name]


@pytest.mark.parametrize("json_array", [False, True])
def test_import_from_files(spark, tmp_path, json_array):
    device = {
        "client_id": 2**63 - 1,
        "user_device_id": 1,
        "first_purchase_date": "2024-02-29",
    }
    users = [
        {"user_id": 1, "devices": [device]},
        {"user_id": 1},
        {"user_id": 2.0},
        7,
        {"devices": 0, "user_id": 3},
    ]
    text = (
        json.dumps(users, indent=2)
        if json_array
        else "\n".join(map(json.dumps, users)) + "\n\n"
    )
    (tmp_path / "users.json").write_text(text)

    loaded = load_documents(spark, str(tmp_path), json_array=json_array)
    outcomes = [outcome for *_, outcome in rows(loaded["import_outcomes"])]
    assert outcomes == ["loaded", "duplicate", "bad_key", "malformed", "loaded"]
    assert rows(loaded["users"]) == [
        (1, [(*device.values(), date(2024, 2, 29))]),
        (3, None),
    ]


def test_import_parses_timezone_offsets_and_keeps_valid_array_elements(
    spark, inputs, tmp_path
):
    expected_times = {
        "2024-01-02T00:00:00Z": datetime(2024, 1, 2),
        "2024-01-03T00:00:00.000001Z": datetime(2024, 1, 3, microsecond=1),
        "2024-01-04T00:00:00+02:00": datetime(2024, 1, 3, 22),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "soon": None,
    }
    docs = [
        ("events", {"product_pk": 1, "user_id": 1, "event_time": time})
        for time in expected_times
    ] + [
        ("users", {"user_id": 1, "devices": [{"client_id": 5}, 7, {"client_id": 6}]}),
        ("messages", {"message_id": "m", "behaviors": [{"type": "purchased"}, 3]}),
        ("friends", {"friend1": 1, "friend2": 2, "since": 2020}),
    ]
    input_rows = [
        {"collection_name": name, "doc_text": json.dumps(doc)} for name, doc in docs
    ]
    loads.load_document_store(spark, inputs(json_docs=input_rows), str(tmp_path))
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert (
        dict(rows(snapshot["events"], "event_time", "event_time_parsed"))
        == expected_times
    )
    assert rows(snapshot["users"], "devices.client_id") == [([5, 6],)]
    assert rows(snapshot["messages"], "behaviors.type") == [(["purchased"],)]
    partly_stored_docs = rows(snapshot["partly_stored"])
    assert [(name, json.loads(text)) for _, name, text in partly_stored_docs] == docs[
        5:
    ]


def test_single_line_json_array_is_read_across_splits(spark, tmp_path, spread_out):
    rng = random.Random(1)

    def make_json_value(depth: int):
        text = "".join(rng.choices('{}[]",\\é\n', k=rng.randrange(6)))
        items = [
            make_json_value(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        fields = {f"{text}{index}": item for index, item in enumerate(items)}
        return rng.choice([text, 7, items, fields, fields, fields])

    arrays = {
        "1.json": [make_json_value(3) for _ in range(300)],
        "2.json": [],
        "3.json": [{"a": []}],
    }
    for name, elements in arrays.items():
        (tmp_path / name).write_text(
            json.dumps(elements, ensure_ascii=False), encoding="utf-8"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows(array_elements(spark, [str(tmp_path)]))
    expected = [element for elements in arrays.values() for element in elements]
    for (_, text), element in zip(actual, expected, strict=True):
        assert (
            text == element if isinstance(element, str) else json.loads(text) == element
        )


def test_truncated_json_array_raises(spark, tmp_path):
    (tmp_path / "users.json").write_text('[{"user_id": 1}, {"user_id": 23')
    with pytest.raises(ValueError, match="not one complete JSON array"):
        load_documents(spark, str(tmp_path), json_array=True)


def test_field_profile_covers_every_schema_field(spark, tmp_path):
    users = [
        {
            "user_id": 1,
            "devices": [{"client_id": 5, "user_device_id": 1}, {"client_id": 5}],
        },
        {"user_id": 2, "devices": []},
        {"user_id": 1, "devices": [{"client_id": 9}]},
    ]
    (tmp_path / "users.json").write_text(json.dumps(users))
    field_profile = rows(loads.import_document_arrays(spark, str(tmp_path)))
    assert len(field_profile) == 48
    assert [row[1:] for row in field_profile if any(row[2:])] == [
        ("devices.client_id", 2, 2, 1),
        ("devices.first_purchase_date", 2, 0, 0),
        ("devices.user_device_id", 2, 1, 1),
        ("user_id", 2, 2, 2),
    ]
