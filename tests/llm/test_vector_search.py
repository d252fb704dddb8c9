"""Tests for exact and approximate vector search against a brute-force baseline."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from shopweave.llm import jobs
from shopweave.llm.curve_search import (
    exact_neighbours,
    nearest_neighbours,
    compute_recall,
)
from shopweave.llm.hilbert import hilbert_keys
from shopweave.llm.impact_search import ImpactIndex, quantise, top_inner_products
from tests.llm.corpora import sample, create_vectors_df, add_conflicting_columns
from tests.support import assert_same_rows, rows

INVALID_VECTOR_ROWS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force_knn(vectors: dict, query_ids, distance_fn, k=10) -> list[tuple]:
    max_dim = max(map(len, vectors.values()))
    padded = {
        vec_id: np.pad(vector, (0, max_dim - len(vector)))
        for vec_id, vector in vectors.items()
    }
    neighbours = []
    for query_id in sorted(query_ids):
        candidate_ids = vectors.keys() - {query_id}
        distances = sorted(
            (distance_fn(padded[query_id], padded[vec_id]), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(distances[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("largest", [1, 3, 500, 10**8])
def test_impact_index_matches_brute_force(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (700, 9)) * (
        rng.random((700, 9)) < 0.7
    )
    vectors[:200], vectors[200] = vectors[0], 0
    ids = rng.permutation(700)
    index = ImpactIndex(ids, vectors)
    for row in range(0, 700, 20):
        scores = vectors @ vectors[row]
        top_k = [
            candidate for candidate in np.lexsort((ids, -scores)) if candidate != row
        ][:10]
        actual = index.search(vectors[row], ids[row], 10)
        assert np.array_equal(actual, (ids[top_k], scores[top_k]))


def test_impact_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4000, 32)) * 4000 / np.arange(1, 33)).astype(np.int64)
    candidates, postings_read = ImpactIndex(np.arange(4000), vectors).possible_members(
        vectors[1], 1, 10
    )
    assert len(candidates) <= 4000 / 32 and postings_read < 0.7 * np.count_nonzero(
        vectors
    )


def test_top_inner_products_handles_edge_cases_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(150, 5)).round(1).tolist(), start=-20))
    vectors |= dict.fromkeys(range(200, 260), vectors[0]) | {
        300: [],
        310: [0.0],
        320: [-0.0001] * 7,
    }
    vectors |= {330: [1e9, -1e9]}
    input_rows = [*vectors.items(), (0, vectors[0]), (1, [9.0]), *INVALID_VECTOR_ROWS]
    df = add_conflicting_columns(create_vectors_df(spark, input_rows, pa.float64()))
    df = df.withColumn("embedding", quantise("embedding", 1024))
    queries_df = df.filter("vec_id % 10 = 0 OR vec_id > 900")
    result_df = top_inner_products(
        df, queries_df, postings_per_shard=300, queries_per_task=7
    )

    quantised = {
        vec_id: np.floor(np.array(vector) * 1024) for vec_id, vector in vectors.items()
    }
    expected = brute_force_knn(
        quantised, [i for i in vectors if i % 10 == 0], lambda a, b: -int(a @ b)
    )
    assert rows(result_df) == [(*hit, -distance) for *hit, distance in expected]


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    input_rows = [
        (0, [2.0**21, 1 / 1024]),
        (1, [2.0**21, 3 / 1024]),
        (2, [1e30]),
        (3, [-1e30]),
    ]
    df = create_vectors_df(spark, input_rows, pa.float32()).withColumn(
        "embedding", quantise("embedding", 1024)
    )
    result_df = top_inner_products(df, df.filter("vec_id = 0"))
    assert rows(result_df) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**62 + 3),
        (0, 3, 3, 1 - 2**63),
    ]


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, search, size):
    df = create_vectors_df(spark, [(n, [1, n]) for n in range(size)], pa.int64())
    pairs = rows(search(df, df), "query_id", "vec_id")
    assert pairs == list(itertools.permutations(range(size), 2))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)), np.uint8)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


def test_small_window_achieves_high_recall_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.05, (4000, 32)
    )
    df = create_vectors_df(spark, list(enumerate(points.tolist())), pa.float32())
    queries_df = df.filter("vec_id % 50 = 0")
    result_df = nearest_neighbours(df, queries_df, window=25, page_rows=500)
    assert (
        compute_recall(result_df, exact_neighbours(df, queries_df, page_rows=500))
        >= 0.95
    )


def test_nearest_neighbours_handles_edge_cases_and_duplicates(spark, spread_out):
    rng = np.random.default_rng(3)
    vectors = dict(enumerate(rng.normal(size=(100, 4)).tolist(), start=-20))
    vectors |= dict.fromkeys(range(200, 260), vectors[0]) | {300: [1.0], 310: [0.5] * 6}
    input_rows = [
        *vectors.items(),
        (0, vectors[0]),
        (1, [9.0]),
        (905, [0.0, -0.0]),
        (906, []),
        *INVALID_VECTOR_ROWS,
    ]
    df = add_conflicting_columns(create_vectors_df(spark, input_rows, pa.float64()))
    queries_df = df.filter("vec_id % 10 = 0 OR vec_id > 900")
    result_df = nearest_neighbours(df, queries_df, recall=1.0, page_rows=40)
    assert_same_rows(
        rows(result_df),
        brute_force_knn(vectors, [i for i in vectors if i % 10 == 0], math.dist),
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in sample(data_dir, "embeddings", "sf0.1")
    }
    exact = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], math.dist
    )
    approximate = rows(jobs.approximate_neighbours(spark, str(data_dir / "sf0.1")))
    assert [hit[:2] for hit in approximate] == [hit[:2] for hit in exact]
    assert all(
        math.isclose(score, math.dist(vectors[q], vectors[v]))
        for q, _, v, score in approximate
    )
    assert len(
        {hit[::2] for hit in approximate} & {hit[::2] for hit in exact}
    ) >= 0.9 * len(exact)
