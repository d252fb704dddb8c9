"""Keyword search with web-style query syntax, English stemming and stop words.

=======================  ==================================================================
``garden tools``         AND: both words; also written with ``and`` or ``&``
``tent or stove``        OR: either clause; also ``|``. Has the lowest precedence
``lamp -solar``          NOT: exclude a word or phrase; also ``!solar`` and ``not solar``
``"camera bag"``         Phrase: words in order; also joined words such as ``kids.toys``
=======================  ==================================================================

Parentheses are not supported, and no input raises a syntax error. An OR clause that contains only
exclusions matches nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.functions.text import stem_english_terms
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.ranking import keep_first

_OR_OPERATOR_PATTERN = r'(?i)(?:\||(?<!\S)or(?!\S))(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_NOT_OPERATOR_PATTERN = r"(?i)(?<![^\s&])(?:not\s+|!\s*)"
_PHRASE_PATTERN = r'-?"[^"]*"?|[^\s&"]+'


def keyword_search(
    products: DataFrame, queries: DataFrame, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Return the products that match each query, with all their columns and a ``score``.

    The score is the fraction of the category code's stems matched by the best OR clause. Each
    distinct code is stemmed once. Each clause is joined to the codes that contain its rarest stem,
    and its phrases and exclusions are then checked against those candidates only.
    """
    distinct_codes = products.select("category_code").dropna().distinct()
    stemmed_codes = distinct_codes.withColumn(
        "stems", stem_english_terms("category_code", stop_words)
    )
    codes = materialize(
        stemmed_codes.withColumn("code_id", F.monotonically_increasing_id())
    )
    inverted_index = codes.select(
        "code_id", F.explode(F.array_distinct("stems")).alias("stem")
    )

    clauses = materialize(_parse_or_clauses(queries, stop_words))
    clause_key = ["query_id", "alternative"]
    required_stems = clauses.select(
        *clause_key, F.explode(F.flatten("wanted")).alias("stem")
    )
    stem_frequencies = skew_join(
        required_stems, inverted_index.groupBy("stem").count(), "stem"
    )
    rarest_stems = keep_first(stem_frequencies, clause_key, ["count", "stem"]).join(
        clauses, clause_key
    )
    candidates = skew_join(inverted_index, rarest_stems, "stem").join(codes, "code_id")

    def contains_phrase(phrase: Column) -> Column:
        return _join_stems_padded(F.col("stems")).contains(_join_stems_padded(phrase))

    matched_stems = F.filter(
        "stems", lambda stem: F.array_contains(F.flatten("wanted"), stem)
    )
    matches = (
        candidates.filter(
            F.forall("wanted", contains_phrase) & ~F.exists("unwanted", contains_phrase)
        )
        .groupBy("query_id", "category_code")
        .agg(F.max(F.size(matched_stems) / F.size("stems")).alias("score"))
    )
    return skew_join(products, matches, "category_code").select(
        "query_id", *products.columns, "score"
    )


def _parse_or_clauses(
    queries: DataFrame, stop_words: Sequence[str] | None
) -> DataFrame:
    """Split each query into OR clauses, with required and excluded phrases as arrays of stems."""
    clauses = queries.select(
        "query_id",
        F.posexplode(F.split("keywords", _OR_OPERATOR_PATTERN)).alias(
            "alternative", "text"
        ),
    )
    phrases = F.transform(
        F.regexp_extract_all(
            F.regexp_replace("text", _NOT_OPERATOR_PATTERN, "-"),
            F.lit(_PHRASE_PATTERN),
            0,
        ),
        lambda text: F.struct(
            text.startswith("-").alias("negated"),
            stem_english_terms(text, stop_words).alias("stems"),
        ),
    )
    return clauses.withColumn("phrases", phrases).selectExpr(
        "query_id",
        "alternative",
        "array_distinct(filter(phrases, p -> size(p.stems) > 0 AND NOT p.negated).stems) AS wanted",
        "array_distinct(filter(phrases, p -> size(p.stems) > 0 AND p.negated).stems) AS unwanted",
    )


def _join_stems_padded(stems: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), stems, F.lit(""))
