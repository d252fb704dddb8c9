"""Tests for reading raw feeds from CSV files. The malformed lines are synthetic."""

import csv
import gzip
import json
import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopweave.plans import ingest, loads
from shopweave.session import settings
from shopweave.sources.csv_feeds import read_with_inferred_schema
from shopweave.sources.raw import RawInputs
from shopweave.sources.schemas import FEEDS
from shopweave.sources.store import TableStore
from tests.support import rows


def write_feed(directory: Path, name: str, records: list[dict]) -> None:
    """Write typed rows as CSV using the feed's value formats, with the columns in reverse order."""

    def format_value(value):
        if isinstance(value, bool) and name == "messages":
            return "t" if value else "f"
        return (
            f"{value} UTC"
            if isinstance(value, datetime) and name == "events"
            else value
        )

    columns = list(FEEDS[name].columns)[::-1]
    with (directory / FEEDS[name].csv_file).open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows(
            [
                columns,
                *([format_value(row[column]) for column in columns] for row in records),
            ]
        )


@pytest.mark.parametrize("name", FEEDS)
def test_csv_feed_matches_typed_table_and_preserves_row_order(
    spark, data_dir, tmp_path, name
):
    records = (
        pq.read_table(data_dir / "sf0.001" / FEEDS[name].table_file)
        .sort_by("line_no")
        .to_pylist()
    )
    write_feed(tmp_path, name, records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual = rows(getattr(RawInputs(spark, tmp_path), name))
    assert actual == [
        tuple((row | {"line_no": line_no}).values())
        for line_no, row in enumerate(records, 2)
    ]


def test_headers_are_resolved_per_file_and_malformed_lines_are_quarantined(
    spark, tmp_path, spread_out
):
    feed_dir = tmp_path / "friends.csv"
    feed_dir.mkdir()
    (feed_dir / "1.csv").write_text(
        '﻿friend1,friend2\n1,2\n3\n"4.0",5\n6,\n', encoding="utf-8"
    )
    (feed_dir / "2.csv").write_text('note,friend2,friend1\n"a, b",8,7\n,9,x\n')
    valid_df = ingest.read_friends_csv(spark, str(tmp_path), str(tmp_path / "typed"))
    assert rows(valid_df) == [(2, 1, 2), (4, 4, 5), (7, 7, 8)]
    quarantine_df = TableStore(spark, tmp_path / "typed").snapshot()[
        "friends_quarantine"
    ]
    assert rows(quarantine_df, "line_no", "reason", "line_text") == [
        (3, "wrong field count", "3"),
        (5, "missing friend2", "6,"),
        (8, "unreadable friend1", ",9,x"),
    ]


def test_quoted_newlines_create_multiline_records_but_stray_quotes_do_not(
    spark, tmp_path, caplog
):
    def make_line(category_code: str, brand: str) -> str:
        return f"2024-01-01 00:00:00 UTC,view,1,2,{category_code},{brand},,3,\n"

    header = ",".join(FEEDS["events"].columns) + "\n"
    lines = [
        make_line('"a\n\n""b"""', '"c,\nd"'),
        make_line('5" disk', "f"),
        make_line("g", "h"),
        '"cut short\n',
    ]
    (tmp_path / "events.csv").write_text(header + "".join(lines))
    raw = RawInputs(spark, tmp_path)
    assert rows(raw.events, "line_no", "category_code", "brand") == [
        (2, 'a\n\n"b"', "c,\nd"),
        (6, '5" disk', "f"),
        (7, "g", "h"),
    ]
    assert rows(raw.refused["events"]) == [(8, "wrong field count", '"cut short')]
    assert "1 lines of events.csv were refused" in caplog.text


def test_records_of_any_length_load_after_stray_quotes_and_across_splits(
    spark, tmp_path, spread_out
):
    def make_line(category_code: str, brand: str = "b") -> str:
        return f"2024-01-01 00:00:00 UTC,view,1,2,{category_code},{brand},,3,"

    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    rng = random.Random(2)
    embedded_csv = "\n".join([make_line("invented")] * 5000)
    expected = [(embedded_csv, "b")]
    lines = [make_line(quote_field(embedded_csv))]
    for _ in range(400):
        fields = [
            "x" + "".join(rng.choices('a,"\n\r', k=rng.randrange(7))) for _ in "cb"
        ]
        unquoted = rng.choice(['5" disk', 'a""b', 'end"', "plain"])
        expected += [(unquoted, "b"), tuple(fields), (",\n,", unquoted)]
        lines += [
            make_line(unquoted),
            make_line(*map(quote_field, fields)),
            make_line(quote_field(",\n,"), unquoted),
        ]
    lines[2:2] = ['"cut short']
    content = "\r\n".join([",".join(FEEDS["events"].columns), *lines])
    (tmp_path / "events.csv").write_bytes(content.encode())

    raw = RawInputs(spark, tmp_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual = rows(raw.events, "line_no", "category_code", "brand")
    assert [row[1:] for row in actual] == expected
    assert rows(raw.refused["events"], "line_text") == [('"cut short',)]


def test_csv_and_parquet_inputs_export_same_rows_without_duplicates_on_rerun(
    spark, data_dir, tmp_path
):
    def read_exported_lines() -> dict:
        """Read the files listed in the manifests, as a non-Spark consumer would."""
        lines_by_dataset = defaultdict(list)
        for model in ("relational", "document", "graph"):
            model_dir = tmp_path / "export" / model
            for name, patterns in json.loads(
                (model_dir / "manifest.json").read_text()
            ).items():
                for file in (
                    file for pattern in patterns for file in model_dir.glob(pattern)
                ):
                    content = gzip.decompress(file.read_bytes())
                    lines_by_dataset[model, name] += content.splitlines()[
                        model != "document" :
                    ]
        return {dataset: sorted(lines) for dataset, lines in lines_by_dataset.items()}

    sample_dir = data_dir / "sf0.001"
    export_dir = str(tmp_path / "export")
    input_counts = []
    for name, feed in FEEDS.items():
        records = (
            pq.read_table(sample_dir / feed.table_file).sort_by("line_no").to_pylist()
        )
        write_feed(tmp_path, name, records)
        input_counts.append(("input", name, len(records)))
    export_counts = rows(loads.clean_and_export_all(spark, str(sample_dir), export_dir))
    expected_lines = read_exported_lines()
    assert rows(loads.clean_csv_delivery(spark, str(tmp_path), export_dir)) == sorted(
        export_counts + input_counts
    )
    assert read_exported_lines() == expected_lines
    assert (
        sorted((*dataset, len(lines)) for dataset, lines in expected_lines.items())
        == export_counts
    )


def test_header_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "friends.csv").write_text("friend1,pal\n1,2\n")
    with pytest.raises(ValueError, match="lacks friend2"):
        ingest.read_friends_csv(spark, str(tmp_path))


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="events.csv"):
        RawInputs(spark, tmp_path).events.count()


def test_rejected_lines_are_reported_for_all_feeds(spark, inputs):
    lines = [
        ("friends", "1,2"),
        ("friends", ""),
        ("first_purchases", "1,2024-02-30,1,1"),
        ("unknown", "?"),
    ]
    source = inputs(
        csv_lines=[{"feed": feed, "line_text": text} for feed, text in lines]
    )
    assert rows(
        ingest.refused_csv_lines(spark, source), "feed", "reason", "line_text"
    ) == [
        ("first_purchases", "unreadable first_purchase_date", "1,2024-02-30,1,1"),
        ("friends", "wrong field count", ""),
    ]


def test_schema_inference(spark, tmp_path):
    (tmp_path / "any.csv").write_bytes(b'name,price,count\r\n"a ""b""",1.5,2\r\n')
    df = read_with_inferred_schema(spark, str(tmp_path / "any.csv"))
    assert df.dtypes == [("name", "string"), ("price", "double"), ("count", "int")]
    assert rows(df) == [('a "b"', 1.5, 2)]
