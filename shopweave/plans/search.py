"""Category search jobs that run directly on raw inputs.

Unranked search uses each product's most frequent category code, matching the relational model.
Ranked searches use each product card's first code, matching the document and graph models.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.analytics import search
from shopweave.analytics.keyword_search import keyword_search
from shopweave.analytics.recommendations import friend_recommendations
from shopweave.model.clean import CleanData
from shopweave.model.documents import rename_card_key_to_product_pk, product_documents
from shopweave.model.people import build_friend_edges
from shopweave.model.products import PRODUCT_KEY, get_most_frequent_codes
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.stacking import union_with_label
from shopweave.plans.defaults import KEYWORDS, TOP_K
from shopweave.sources.scratch import frees_scratch
from shopweave.sources.store import TableStore


@frees_scratch
def term_postings(
    spark: SparkSession, source: str, location: str | None = None
) -> DataFrame:
    """Build and overwrite the inverted index of category codes used by ``index_search``."""
    postings = search.build_postings(
        rename_card_key_to_product_pk(CleanData.read(spark, source).cards)
    )
    with TableStore(spark, location).update() as transaction:
        transaction.write("postings", postings.sortWithinPartitions("term"))
        transaction.write("corpus", search.corpus_statistics(transaction["postings"]))
    return transaction["postings"]


def search_all_terms(spark: SparkSession, source: str) -> DataFrame:
    """For each saved query, return the product cards whose category code contains all keywords."""
    data = CleanData.read(spark, source, shared=True)
    return _find_cards_matching_all_terms(data, data.raw.search_queries).selectExpr(
        "query_id",
        "product_pk AS product_card_pk",
        "product_id",
        "brand",
        "category_code",
    )


def search_term_share(spark: SparkSession, source: str) -> DataFrame:
    """For each saved query, rank products by the fraction of category code terms that match."""
    data = CleanData.read(spark, source)
    products = product_documents(data.cards)
    hits = search.rank_hits(
        search.term_share_scores(
            search.build_postings(products), data.raw.search_queries
        )
    )
    return hits.join(products, "product_pk").select(
        "query_id", *products.columns, "score", "place"
    )


def search_bm25(spark: SparkSession, source: str) -> DataFrame:
    """For each saved query, score products by the BM25 relevance of their category code."""
    data = CleanData.read(spark, source)
    products = product_documents(data.cards)
    hits = search.bm25_scores(search.build_postings(products), data.raw.search_queries)
    return hits.join(products, "product_pk").select(
        "query_id", "product_pk", "brand", "score"
    )


def search_stemmed_keywords(
    spark: SparkSession, source: str, keywords: str | None = None
) -> DataFrame:
    """Search with stemming, stop words, phrases and boolean operators; default to saved queries."""
    data = CleanData.read(spark, source)
    queries = (
        data.raw.search_queries
        if keywords is None
        else search.create_query_df(spark, keywords)
    )
    return keyword_search(product_documents(data.cards), queries)


def search_box_expressions(spark: SparkSession, source: str) -> DataFrame:
    """Run the queries from the shop's search box, using its custom stop words."""
    data = CleanData.read(spark, source)
    products = product_documents(data.cards)
    return keyword_search(products, data.raw.search_expressions, data.raw.stop_words)


def search_from_recommendations(
    spark: SparkSession, source: str, k: int = TOP_K
) -> DataFrame:
    """Find products similar in category to each user's top friend-based recommendation."""
    data = CleanData.read(spark, source)
    top_recommendations = friend_recommendations(
        rename_card_key_to_product_pk(data.events),
        build_friend_edges(data.friends),
        k=1,
    )
    seed_products = materialize(
        top_recommendations.selectExpr("user_id", "product_pk AS source_pk")
    )
    similar_products = search.similar_products(
        seed_products.select("source_pk").distinct(),
        rename_card_key_to_product_pk(data.cards),
        k,
    )
    return skew_join(seed_products, similar_products, "source_pk").select(
        "user_id", "place", "source_pk", "product_pk", "score"
    )


def full_text_search(
    spark: SparkSession, source: str, keywords: str = KEYWORDS
) -> dict[str, DataFrame]:
    """Return the three sections of ``category_search_report`` as separate DataFrames.

    Ranked results are sorted by descending score.
    """
    results = _build_search_results(spark, source, keywords)
    return {
        name: (
            hits.orderBy(F.desc("score"), "product_pk")
            if "score" in hits.columns
            else hits
        )
        for name, hits in results.items()
    }


def category_search_report(
    spark: SparkSession, source: str, keywords: str = KEYWORDS
) -> DataFrame:
    """Run one query through the unranked search and both ranked searches, and union the results."""
    return union_with_label(_build_search_results(spark, source, keywords), "section")


def _build_search_results(
    spark: SparkSession, source: str, keywords: str
) -> dict[str, DataFrame]:
    data = CleanData.read(spark, source, shared=True)
    query = search.create_query_df(spark, keywords)
    products = product_documents(data.cards)
    postings = search.build_postings(products)
    output_columns = ["product_pk", "product_id", "brand", "category_code"]
    scorers = {"term_share": search.term_share_scores, "bm25": search.bm25_scores}
    return {
        "all_terms": _find_cards_matching_all_terms(data, query).select(*output_columns)
    } | {
        name: scorer(postings, query)
        .join(products, "product_pk")
        .select(*output_columns, "score")
        for name, scorer in scorers.items()
    }


def _find_cards_matching_all_terms(data: CleanData, queries: DataFrame) -> DataFrame:
    category_codes = get_most_frequent_codes(data.listings)
    cards = (
        rename_card_key_to_product_pk(data.cards)
        .drop("category_code")
        .join(category_codes, PRODUCT_KEY)
    )
    return search.match_all_terms(search.build_postings(cards), queries).join(
        cards, "product_pk"
    )
