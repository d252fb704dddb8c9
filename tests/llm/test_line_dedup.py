"""Test perfect hashing, and line deduplication against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shopweave.llm import line_dedup
from shopweave.llm.line_dedup import drop_repeated_lines, build_line_index
from shopweave.llm.perfect_hash import PerfectHash
from shopweave.llm.sharding import visit_shards
from tests.llm.corpora import (
    MAX_DOC_ID,
    collect_row_counts,
    create_documents_df,
    generate_long_text,
    generate_corpus_with_duplicates,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def normalize_line(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def brute_force_line_dedup(rows, min_documents=2) -> Counter:
    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                MAX_DOC_ID if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(key := normalize_line(line)) < 10
            or len(doc_ids_by_line[key]) < min_documents
            or min(doc_ids_by_line[key]) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.column_stack([np.arange(size) % 7, np.arange(size)]).astype(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.bits.words) <= 4 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("min_documents", [2, 3])
def test_broadcast_and_sharded_lookups_match_brute_force(spark, min_documents):
    nine_chars = "ääääääääÄ"
    ten_chars = "ääääääääÄx"
    long_text = generate_long_text(100_000)
    rows = [
        *generate_corpus_with_duplicates(min_documents),
        (
            2000,
            f"{nine_chars}\n{ten_chars}\nonly here, twice\nonly here, twice\n{long_text}",
        ),
        (
            2001,
            f"{nine_chars}\n  ääääääääÄX\r\n{ten_chars.lower()}\n{ten_chars}\n{long_text.splitlines()[-1]}\n",
        ),
    ]
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    index = build_line_index(input_df, lines_per_shard=300)
    assert index.shards > 5
    broadcast_df, sharded_df = (
        drop_repeated_lines(input_df, index, min_documents, broadcast_bytes)
        for broadcast_bytes in (1 << 20, 0)
    )
    assert collect_row_counts(broadcast_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        rows, min_documents
    )
    assert broadcast_df.columns == sharded_df.columns and collect_row_counts(
        broadcast_df
    ) == collect_row_counts(sharded_df)
    assert "Exchange" not in get_physical_plan(broadcast_df)


def test_hot_key_probes_are_distributed_across_tasks(spark, monkeypatch):
    def visit_shards_in_small_batches(shards, probes_df, keys, _, lookup_fn, schema):
        def lookup_with_size_check(shard, probes):
            if len(probes) > 600:
                raise ValueError(f"{len(probes)} probes met in one call.")
            return lookup_fn(shard, probes)

        return visit_shards(
            shards, probes_df, keys, 100, lookup_with_size_check, schema
        )

    monkeypatch.setattr(line_dedup, "visit_shards", visit_shards_in_small_batches)
    line = "all rights reserved"
    input_df = spark.range(0, 1201, 1, 8).selectExpr(
        "least(id, 1) AS doc_id", f"'{line}' AS text"
    )
    actual = collect_row_counts(
        drop_repeated_lines(input_df, broadcast_bytes=0), *RESULT_COLUMNS
    )
    assert actual == {(0, line, 1, 0): 1, (1, "", 1, 1): 1200}


def test_existing_index_deduplicates_new_documents(spark):
    index = build_line_index(
        create_documents_df(spark, [(n, "all rights reserved") for n in range(300)])
    )
    new_df = create_documents_df(
        spark, [(500, "a line of its own\nAll rights reserved")]
    )
    assert collect_row_counts(drop_repeated_lines(new_df, index), *RESULT_COLUMNS) == {
        (500, "a line of its own", 2, 1): 1
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input(spark, rows):
    assert collect_row_counts(
        drop_repeated_lines(create_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(rows)
