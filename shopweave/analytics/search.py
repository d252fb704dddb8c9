"""Keyword search over category codes, implemented as joins on a postings table (inverted index).

``products`` have a product_pk and a category_code, and ``queries`` have a query_id and keywords.
All queries are evaluated in a single pass. Keyword case, order and repetition are ignored, and a
query with no terms matches nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.text import tokenize
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.merged_lists import top_k_from_merged_lists
from shopweave.operators.ordered import add_row_numbers_per_key
from shopweave.operators.ranking import top_k

_HIT_KEY = ["query_id", "product_pk"]


def create_query_df(spark: SparkSession, keywords: str) -> DataFrame:
    """Create a single-row queries DataFrame from a keyword string."""
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("query_id"), F.lit(keywords).alias("keywords")
    )


def build_postings(
    documents: DataFrame, key_col: str = "product_pk", text_col: str = "category_code"
) -> DataFrame:
    """Build one row per document and distinct term, with term frequency ``tf`` and ``doc_len``.

    Sorting a document's terms makes equal terms adjacent, so they can be counted without a shuffle.
    """
    tokenized = documents.select(
        key_col, F.sort_array(tokenize(text_col)).alias("terms")
    )
    run_ends_expr = "array_compact(transform(terms, (term, i) -> IF(term <=> get(terms, i + 1), NULL, i)))"
    run_length_expr = "i - nvl(get(ends, run - 1), -1)"
    term_counts_expr = f"transform(ends, (i, run) -> struct(terms[i] AS term, {run_length_expr} AS tf))"
    with_run_ends = tokenized.selectExpr(
        "*", f"{run_ends_expr} AS ends", "size(terms) AS doc_len"
    )
    return with_run_ends.selectExpr(key_col, f"inline({term_counts_expr})", "doc_len")


def corpus_statistics(postings: DataFrame) -> DataFrame:
    """Return one row with the number of documents with terms (``size``) and their ``mean_len``."""
    # tf / doc_len sums to 1 per document, so the total counts documents without a shuffle.
    doc_count_expr = "round(sum(tf / doc_len))"
    return postings.selectExpr(
        f"bigint({doc_count_expr}) AS size", f"sum(tf) / {doc_count_expr} AS mean_len"
    )


def filter_postings(postings: DataFrame, keywords: str) -> DataFrame:
    """Filter postings to the terms in ``keywords``. The filter is pushed down to the index scan."""
    (query_terms,) = (
        create_query_df(postings.sparkSession, keywords)
        .select(tokenize("keywords"))
        .first()
    )
    return postings.filter(F.col("term").isin(query_terms))


def match_all_terms(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the (query_id, product_pk) pairs where the product contains every query term."""
    match_counts = (
        skew_join(postings, _explode_query_terms(queries), "term")
        .groupBy(*_HIT_KEY, "query_len")
        .count()
    )
    return match_counts.filter("count = query_len").select(*_HIT_KEY)


def term_share_scores(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Score products that match any keyword by the fraction of their terms found in the query."""
    hits = skew_join(postings, _explode_query_terms(queries), "term")
    return hits.groupBy(*_HIT_KEY).agg((F.sum("tf") / F.max("doc_len")).alias("score"))


def bm25_scores(
    postings: DataFrame,
    queries: DataFrame,
    corpus: DataFrame | None = None,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Score products that match any keyword using BM25 (Robertson and Zaragoza, 2009).

    With precomputed ``corpus_statistics``, the postings only need to cover the query terms.
    """
    corpus = corpus_statistics(postings) if corpus is None else corpus
    query_terms = skew_join(
        _explode_query_terms(queries), postings.groupBy("term").count(), "term"
    )
    # Materialize first so that Spark knows the table's size and can avoid shuffling the postings.
    query_terms = materialize(
        query_terms.withColumn("corpus", corpus.selectExpr("struct(*)").scalar())
    )

    doc_freq, tf = F.col("count"), F.col("tf")
    idf = F.log1p((F.col("corpus.size") - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_len = F.col("doc_len") / F.col("corpus.mean_len")
    saturated_tf = tf * (k1 + 1) / (tf + k1 * (1 - b + b * relative_len))
    return (
        skew_join(postings, query_terms, "term")
        .groupBy(*_HIT_KEY)
        .agg(F.sum(idf * saturated_tf).alias("score"))
    )


def rank_hits(hits: DataFrame) -> DataFrame:
    """Rank each query's hits from 1, highest score first. A query may match most products."""
    return add_row_numbers_per_key(
        hits, ["query_id"], [F.desc("score"), "product_pk"], "place"
    )


def similar_products(sources: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` other products per source_pk by term share against its category code.

    Products with the same code have the same score, and ties are broken by lowest key. Each
    distinct code is therefore queried once, and only its ``k + 1`` lowest keys are candidates. The
    extra candidate is needed because each source is later removed from its own results.
    """
    product_codes = products.select("product_pk", "category_code").dropna()
    source_products = product_codes.withColumnRenamed("product_pk", "source_pk").join(
        sources, "source_pk", "left_semi"
    )
    query_codes = materialize(
        source_products.groupBy("category_code").agg(F.min("source_pk").alias("owner"))
    )
    query_terms = query_codes.select(
        "owner", F.explode(F.array_distinct(tokenize("category_code"))).alias("list")
    )

    candidates = top_k(product_codes, ["category_code"], ["product_pk"], k + 1)
    postings = build_postings(candidates).selectExpr(
        "term AS list", "product_pk", "doc_len", "tf AS weight"
    )
    score = F.col("weight") / F.col("doc_len")
    top_matches = top_k_from_merged_lists(
        query_terms,
        postings,
        ["product_pk", "doc_len"],
        [score.desc(), "product_pk"],
        k + 1,
    )

    hits = (
        skew_join(source_products, query_codes, "category_code")
        .transform(skew_join, top_matches, "owner")
        .filter("product_pk <> source_pk")
        .select("source_pk", "product_pk", score.alias("score"))
    )
    return top_k(hits, ["source_pk"], [F.desc("score"), "product_pk"], k)


def _explode_query_terms(queries: DataFrame) -> DataFrame:
    query_terms = F.array_distinct(tokenize("keywords"))
    return queries.withColumn("query_len", F.size(query_terms)).select(
        "query_id", "query_len", F.explode(query_terms).alias("term")
    )
