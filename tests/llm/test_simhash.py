"""Test SimHash, bit-sliced Hamming distance and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shopweave.llm import jobs, simhash
from shopweave.llm.bit_slices import find_pairs_within_radius
from shopweave.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_blocking_masks,
    near_duplicate_groups,
    find_spanning_edges,
)
from shopweave.operators.ranking import keep_first
from tests.llm.corpora import (
    MAX_DOC_ID,
    collect_row_counts,
    create_documents_df,
    generate_long_text,
    generate_corpus_with_duplicates,
    sample,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

UINT64_MODULUS = 2**64


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_hamming_distance(fingerprints, radius=4) -> dict:
    fingerprints = set(fingerprints)
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def brute_force_simhash_clusters(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance(fp for _, fp in fingerprints)
    canonical_ids = {}
    for doc_id, fp in sorted(
        fingerprints, key=lambda row: MAX_DOC_ID if row[0] is None else row[0]
    ):
        canonical_ids.setdefault(clusters[fp], doc_id)
    return [(doc_id, fp, canonical_ids[clusters[fp]]) for doc_id, fp in fingerprints]


def generate_random_walk_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = [0, 2**63 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 17])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = [
        *generate_random_walk_fingerprints(300),
        0,
        UINT64_MODULUS - 1,
        UINT64_MODULUS - 2,
    ]
    stops = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    chunks = find_pairs_within_radius(np.array(fingerprints, np.uint64), stops, radius)
    actual = sorted(pair for chunk in chunks for pair in zip(*chunk, strict=True))
    pairs = (
        (i, j) for i, j in combinations(range(len(fingerprints)), 2) if j < stops[i]
    )
    assert actual == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count", [10, 10**9, 10**11])
def test_similar_fingerprints_share_a_blocking_key_at_any_corpus_size(count):
    rng = random.Random(0)
    masks = build_blocking_masks(count, 4)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flip_mask & mask == 0 for mask in masks)
    assert (
        count / 2 ** min((mask % UINT64_MODULUS).bit_count() for mask in masks) < 10_000
    )


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    fingerprints = generate_random_walk_fingerprints(400)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = find_spanning_edges(
        fingerprints_df, len(fingerprints), radius=4, cell_rows=8
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints)


def test_long_text_is_fingerprinted_without_truncation():
    text = generate_long_text(70_000)
    assert fingerprint(text.encode(), 4) % UINT64_MODULUS == reference_simhash(text)


def test_edge_case_rows_match_brute_force(spark, spread_out):
    rows = generate_corpus_with_duplicates(3)
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    expected = brute_force_simhash_clusters(rows)
    actual = near_duplicate_groups(input_df).collect()
    assert Counter(
        (doc_id, fp % UINT64_MODULUS, canonical_id)
        for doc_id, fp, canonical_id in actual
    ) == Counter(expected)

    deduplicated_df = drop_near_duplicates(input_df)
    assert get_physical_plan(deduplicated_df).count("Exchange") == len(
        ["documents", "keepers"]
    )
    assert deduplicated_df.columns == input_df.columns and collect_row_counts(
        deduplicated_df
    ) <= collect_row_counts(input_df)
    clusters = cluster_by_hamming_distance(fp for _, fp, _ in expected)
    retained_counts = Counter(
        (clusters[reference_simhash(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert retained_counts == {
        (clusters[fp], canonical_id): 1 for _, fp, canonical_id in expected
    }


def test_hot_key_duplicates_are_removed_before_final_join(
    spark, spread_out, monkeypatch
):
    input_counts = []

    def keep_first_spy(df, *args):
        input_counts.append(df.count())
        return keep_first(df, *args)

    monkeypatch.setattr(simhash, "keep_first", keep_first_spy)
    input_df = spark.range(1000, 1602, 1, 6).selectExpr(
        "IF(id < 1002, id, NULL) AS doc_id",
        "IF(id < 1002, concat('text ', id), NULL) AS text",
        "id AS arrival",
    )
    actual = collect_row_counts(drop_near_duplicates(input_df), "doc_id", "arrival")
    assert actual == {
        (1000, 1000): 1,
        (1001, 1001): 1,
        (None, 1002): 1,
    } and input_counts == [3]


def test_job_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in sample(data_dir, "documents", "sf0.001")
    ]
    expected = Counter(
        (doc_id, f"{fp:016x}", canonical_id)
        for doc_id, fp, canonical_id in brute_force_simhash_clusters(rows)
    )
    assert (
        collect_row_counts(jobs.simhash_groups(spark, str(data_dir / "sf0.001")))
        == expected
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
