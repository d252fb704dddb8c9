"""Search tests on catalogues small enough to verify by hand."""

import math

import pytest

from shopweave.analytics.search import similar_products, build_postings
from shopweave.plans import search, stored
from shopweave.plans.sql import build_query
from tests.support import (
    assert_matches_sql,
    make_event,
    create_df,
    get_physical_plan,
    rows,
)

CATEGORY_CODES = [
    "garden.tools.shears",
    "garden.lighting.solar_lamp",
    "home.lighting.lamp",
    "accessories.bag.camera_bag",
    "camera.lens.bag",
    None,
]

# Expected products for each query, as 1-based positions in CATEGORY_CODES.
EXPECTED_HITS = {
    "Gardening TOOL": [1],
    "lights for the garden": [2],
    "lamps AND garden & solar": [2],
    "lamp -solar": [3],
    "lamp !solar": [3],
    "lamp and not solar": [3],
    'lighting -"solar lamps"': [3],
    "shears or home lamp": [1, 3],
    "lens|shear": [1, 5],
    "camera bag": [4, 5],
    '"camera bags"': [4],
    "camera.bag": [4],
    '"lens or bag"': [5],
    '"camera lens': [5],
    "lamp zeppelin": [],
    "lam": [],
    "-lamp": [],
    "the or": [],
    "": [],
    None: [],
}


def make_catalogue_events(codes):
    return [
        make_event(product_id=i, category_code=code) for i, code in enumerate(codes, 1)
    ]


def test_search_handles_stemming_stop_words_phrases_and_operators(spark, inputs):
    queries = [
        {"query_id": i, "keywords": text} for i, text in enumerate(EXPECTED_HITS)
    ]
    source = inputs(
        events=make_catalogue_events(CATEGORY_CODES), search_queries=queries
    )
    hits = rows(
        search.search_stemmed_keywords(spark, source), "query_id", "product_pk", "score"
    )
    actual = {
        text: [product_pk for query_id, product_pk, _ in hits if query_id == i]
        for i, text in enumerate(EXPECTED_HITS)
    }
    assert actual == EXPECTED_HITS
    assert hits[0] == (0, 1, 2 / 3)


def test_full_text_search_returns_all_terms_term_share_and_bm25_results(spark, inputs):
    source = inputs(
        events=make_catalogue_events(
            ["electronics.audio", "Electronics.Smartphone", "kids.toys", "..."]
        )
    )
    results = search.full_text_search(
        spark, source, "smartphone ELECTRONICS smartphone"
    )
    assert rows(results["all_terms"], "product_pk") == [(2,)]
    assert results["term_share"].select("product_pk", "score").collect() == [
        (2, 1.0),
        (1, 0.5),
    ]
    common_idf = math.log(1 + 1.5 / 2.5)
    rare_idf = math.log(1 + 2.5 / 1.5)
    assert [hit.score for hit in results["bm25"].collect()] == pytest.approx(
        [common_idf + rare_idf, common_idf]
    )


def test_stored_index_scores_match_direct_search(spark, awkward_dir, tmp_path):
    search.term_postings(spark, awkward_dir, str(tmp_path))
    expected_sql = (
        f"SELECT product_pk, score FROM ({build_query('category_search_report')})"
    )
    hits_df = stored.index_search(spark, str(tmp_path))
    assert_matches_sql(hits_df, f"{expected_sql} WHERE section = 'bm25'", awkward_dir)
    assert "PushedFilters: [In(term, [electronics,smartphone])" in get_physical_plan(
        hits_df
    )
    assert rows(stored.index_search(spark, str(tmp_path), "?!")) == []


def test_build_postings_does_not_truncate_long_text(spark):
    text = "a.b." * 20_000 + "last"
    postings_df = build_postings(
        create_df(spark, "product_pk bigint, category_code string", [(1, text)])
    )
    assert rows(postings_df) == [
        (1, "a", 20_000, 40_001),
        (1, "b", 20_000, 40_001),
        (1, "last", 1, 40_001),
    ]


def test_similar_products_matches_brute_force_with_skewed_terms(spark):
    terms_by_pk = {
        pk: ["shop", "sale", f"aisle{pk // 3}", f"item{pk}"][pk % 2 :]
        for pk in range(700)
    }
    products_df = create_df(
        spark,
        "product_pk bigint, category_code string",
        [(pk, ".".join(terms)) for pk, terms in terms_by_pk.items()],
    )

    def get_top_matches(source_pk):
        scores = {
            pk: len({*terms} & {*terms_by_pk[source_pk]}) / len(terms)
            for pk, terms in terms_by_pk.items()
            if pk != source_pk
        }
        return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:4]

    expected = [
        (pk, *hit, rank)
        for pk in terms_by_pk
        for rank, hit in enumerate(get_top_matches(pk), 1)
    ]
    result_df = similar_products(
        products_df.selectExpr("product_pk AS source_pk"), products_df, k=4
    )
    assert rows(result_df) == sorted(expected)


def test_search_box_removes_only_custom_stop_words(spark, inputs):
    codes = ["garden.lights", "the.lamps", "garden.tools"]
    queries = ["cheap lighting", "the", '"garden tool" or lamp -the', "cheap"]
    source = inputs(
        events=[make_event(1, i, category_code=code) for i, code in enumerate(codes)],
        search_expressions=[
            {"query_id": i, "keywords": text} for i, text in enumerate(queries)
        ],
        stop_words=[{"word": "cheap"}],
    )
    hits_df = search.search_box_expressions(spark, source)
    assert rows(hits_df, "query_id", "category_code") == list(enumerate(codes))
