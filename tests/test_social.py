"""Graph algorithm tests on difficult topologies: long chains, hubs and planted cliques."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shopweave.plans import social
from shopweave.plans.sql import build_query
from shopweave.social import paths
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    connect_duckdb,
    make_friendships,
    make_message,
    rows,
)


def test_connected_components_on_long_shuffled_chain_and_star(spark, inputs):
    chain = random.Random(4).sample(range(1, 501), 500)
    spokes = range(1001, 1200)
    source = inputs(
        friends=make_friendships(
            *pairwise(chain), *((1500, spoke) for spoke in spokes), (-7, -7)
        )
    )
    expected = [
        (-7, -7, 1),
        *((user, 1, 500) for user in chain),
        *((user, 1001, 200) for user in [*spokes, 1500]),
    ]
    assert rows(social.friend_components(spark, source)) == sorted(expected)


def test_distances_on_chain_with_buyers_at_both_ends(spark, inputs):
    source = inputs(
        friends=make_friendships(*pairwise(range(9)), (20, 21)),
        messages=[make_message(user, user, purchased=None) for user in (8, 0, 30)],
    )
    chain_distances = [
        (user, min(user, 8 - user), 0 if user <= 4 else 8) for user in range(9)
    ]
    assert rows(social.buyer_friend_distance(spark, source)) == [
        *chain_distances,
        (20, None, None),
        (21, None, None),
        (30, 0, 30),
    ]


def test_cascade_uses_longest_path_and_lowest_origin_id(spark, inputs):
    days = {9: 1, 8: 2, 7: 3, 1: 3, 5: 4, 6: 4}
    source = inputs(
        friends=make_friendships((9, 8), (8, 7), (7, 5), (1, 5), (5, 6), (5, 5)),
        messages=[
            make_message(user, user, purchased=parse_timestamp(f"01-0{day}"))
            for user, day in days.items()
        ],
    )
    actual = rows(
        social.purchase_cascades(spark, source), "user_id", "depth", "origin_user_id"
    )
    assert actual == [(1, 0, 1), (5, 3, 1), (6, 0, 6), (7, 2, 9), (8, 1, 9), (9, 0, 9)]


@pytest.mark.parametrize(
    "job", [social.buyer_friend_distance, social.purchase_cascades]
)
def test_long_chains_between_dense_subgraphs_need_few_iterations(
    spark, inputs, monkeypatch, job
):
    rng = random.Random(5)
    chain = rng.sample(range(100, 700), 600)
    dense_edges = [
        (rng.choice(nodes), rng.choice(nodes))
        for nodes in [chain[:6], chain[300:306]] * 9
    ]
    cycle_edges = [*pairwise([chain[450], *range(1000, 1041), chain[450]])]
    buyers = chain if job is social.purchase_cascades else [chain[0], chain[200]]
    start = parse_timestamp("01-01")
    source = inputs(
        friends=make_friendships(
            *pairwise(chain), *dense_edges, *cycle_edges, (1, 2), (2, 3), (3, 1)
        ),
        messages=[
            make_message(user, user, purchased=start + timedelta(hours=i))
            for i, user in enumerate(buyers)
        ],
    )
    extend_spy = Mock(wraps=paths._extended)
    monkeypatch.setattr(paths, "_extended", extend_spy)
    assert_matches_sql(job(spark, source), build_query(job.__name__), source)
    assert extend_spy.call_count < 25


def test_distances_and_path_pruning_on_ladder_with_unreachable_cycle(
    spark, inputs, monkeypatch
):
    num_rungs = 66
    rails = [range(num_rungs), range(100, 100 + num_rungs)]
    ladder_edges = [*pairwise(rails[0]), *pairwise(rails[1]), *zip(*rails, strict=True)]
    source = inputs(
        friends=make_friendships(*ladder_edges, (201, 202), (202, 203), (203, 201)),
        messages=[make_message(1, 0, purchased=None)],
    )
    original_extend, row_counts = paths._extended, []

    def record_count_and_extend(paths_df, *args):
        files = (urlparse(uri).path for uri in paths_df.inputFiles())
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return original_extend(paths_df, *args)

    monkeypatch.setattr(paths, "_extended", record_count_and_extend)
    assert rows(social.buyer_friend_distance(spark, source)) == [
        *((user, user % 100 + user // 100, 0) for rail in rails for user in rail),
        *((user, None, None) for user in (201, 202, 203)),
    ]
    assert row_counts[-1] < row_counts[0] / 10


def test_single_pagerank_iteration_on_star_graph(spark, inputs):
    source = inputs(friends=make_friendships((1, 2), (3, 1), (1, 3), (4, 4)))
    users, degrees, scores = zip(
        *rows(social.friend_influence_rank(spark, source, iterations=1)), strict=True
    )
    assert (users, degrees) == ((1, 2, 3), (2, 1, 1))
    assert scores == pytest.approx(
        [0.05 + 0.85 * 2 / 3, 0.05 + 0.85 / 6, 0.05 + 0.85 / 6]
    )


def test_detects_planted_cliques_despite_shared_hub(spark, inputs):
    cliques = [range(start, start + 6) for start in range(0, 80, 10)]
    clique_edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    hub_edges = [(999, user) for clique in cliques for user in clique]
    source = inputs(
        friends=make_friendships(*clique_edges, *hub_edges, (500, 501), (600, 600))
    )
    actual = dict(
        rows(social.friend_communities(spark, source), "user_id", "community_id")
    )
    del actual[999]
    assert actual == {
        user: clique[0] for clique in [*cliques, (500, 501)] for user in clique
    }


def test_communities_have_high_modularity_and_are_partition_independent(
    spark, data_dir, request
):
    source = str(data_dir / "sf0.001")
    actual = rows(social.friend_communities(spark, source))
    labels = {user: label for user, label, _ in actual}
    edges = [
        (src, dst)
        for src, dst in connect_duckdb(source)
        .sql(build_query("canonical_friends"))
        .fetchall()
        if src != dst
    ]
    degrees = Counter(labels[user] for edge in edges for user in edge)
    num_internal = sum(labels[src] == labels[dst] for src, dst in edges)

    assert (
        num_internal / len(edges)
        - sum((degree / 2 / len(edges)) ** 2 for degree in degrees.values())
        > 0.6
    )
    assert labels.keys() == {user for edge in edges for user in edge}
    sizes = Counter(labels.values())
    assert all(
        label <= user and labels[label] == label and sizes[label] == size
        for user, label, size in actual
    )
    request.getfixturevalue("spread_out")
    assert rows(social.friend_communities(spark, source)) == actual


@pytest.mark.parametrize(
    "job",
    [
        social.friend_components,
        social.friend_communities,
        social.friend_influence_rank,
        social.buyer_friend_distance,
        social.purchase_cascades,
    ],
)
def test_empty_graph_returns_no_rows(spark, inputs, job):
    assert rows(job(spark, inputs())) == []
