"""Campaign, recommendation and search queries that read stored models instead of raw inputs.

``model`` is the output location of a load job. The data is already cleaned, so these jobs are
suited to frequent runs. Each query is tailored to its data model. A missing table raises an error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.analytics import (
    attribution,
    cohorts,
    recommendations,
    search,
    shop_impact,
)
from shopweave.functions.ids import pack_id
from shopweave.model.campaigns import build_campaign_lookup
from shopweave.model.messages import RESPONSE_TYPES
from shopweave.model.people import canonical_friends, build_friend_edges
from shopweave.operators.joins import skew_join
from shopweave.plans.defaults import CAMPAIGN_ID, KEYWORDS, TOP_K, WINDOW_DAYS
from shopweave.sources.store import Snapshot, TableStore


def relational_campaign_effectiveness(
    spark: SparkSession,
    model: str,
    window_days: int = WINDOW_DAYS,
    as_of: str | None = None,
    k: int = TOP_K,
    strict_type: bool = False,
) -> DataFrame:
    """Query the relational model for the top campaigns by conversion."""
    tables = _open_snapshot(spark, model)
    campaigns = tables["campaigns"].join(
        tables["campaign_bulks"], "campaign_pk", "left"
    )
    templates = (
        tables["messages"]
        .join(
            build_campaign_lookup(campaigns, "campaign_pk"),
            ["campaign_id", "message_type"],
        )
        .selectExpr(
            "id",
            "campaign_id",
            "message_type AS campaign_type",
            "started_at",
            "finished_at",
        )
    )
    sends, behaviors = (
        tables[name]
        .withColumn("message", pack_id(F.col("message_id")))
        .drop("message_id")
        for name in ("message_sent", "message_behaviors")
    )
    behaviors = behaviors.filter(F.col("type").isin(*RESPONSE_TYPES))
    responses = skew_join(sends.join(behaviors, "message", "left"), templates, "id")
    window = attribution.AttributionWindow(as_of, window_days)
    return attribution.top_campaigns(
        attribution.campaign_scores(responses, tables["friends"], window, strict_type),
        k,
    )


def relational_friend_purchases(
    spark: SparkSession,
    model: str,
    user_id: int | None = None,
    k: int = TOP_K,
    both_ways: bool = False,
) -> DataFrame:
    """Query the relational model for the product cards most often purchased by a user's friends."""
    tables = _open_snapshot(spark, model)
    edges = build_friend_edges(tables["friends"], both_ways)
    return recommendations.friend_purchase_recommendations(
        tables["events"], tables["product_cards"], edges, k, user_id
    )


def relational_search(
    spark: SparkSession, model: str, keywords: str = KEYWORDS
) -> DataFrame:
    """Query the relational model for product cards whose category code matches all keywords."""
    tables = _open_snapshot(spark, model)
    hits = search.match_all_terms(
        search.build_postings(tables["products"]),
        search.create_query_df(spark, keywords),
    )
    cards = tables["product_cards"].join(
        hits.join(tables["products"], "product_pk"), "product_pk"
    )
    return cards.select("product_card_pk", "product_id", "brand", "category_code")


def document_purchase_cohorts(
    spark: SparkSession, model: str, k: int = TOP_K
) -> DataFrame:
    """Query the document model for the top campaigns among buyers with a friend who also bought."""
    collections = _open_snapshot(spark, model)
    scores = cohorts.social_purchase_cohorts(
        collections["messages"],
        collections["campaigns"],
        canonical_friends(collections["friends"]),
    )
    return attribution.top_campaigns(scores, k)


def document_session_views(
    spark: SparkSession,
    model: str,
    user_id: int | None = None,
    user_session: str | None = None,
) -> DataFrame:
    """Query the document model for the views per product within a session."""
    collections = _open_snapshot(spark, model)
    events = skew_join(collections["events"], collections["products"], "product_pk")
    return recommendations.session_views(events, user_id, user_session)


def document_search(
    spark: SparkSession, model: str, keywords: str = KEYWORDS
) -> DataFrame:
    """Return full product documents ranked by the fraction of category code terms that match."""
    products = _open_snapshot(spark, model)["products"]
    hits = search.term_share_scores(
        search.build_postings(products), search.create_query_df(spark, keywords)
    )
    return _sort_by_score(products.join(hits.drop("query_id"), "product_pk"))


def graph_post_message_purchases(
    spark: SparkSession, model: str, campaign_id: int = CAMPAIGN_ID
) -> DataFrame:
    """Query the graph model for distinct products purchased after receiving a campaign message."""
    graph = _open_snapshot(spark, model)
    messages = skew_join(graph["BELONGS_TO"], graph["campaign"], "campaign_pk").select(
        "message_id", "campaign_id"
    )
    sends = graph["SENT_TO"].join(messages, "message_id")
    return shop_impact.post_message_purchases(
        sends, graph["OWNS"], graph["INTERACTED_WITH"], campaign_id=campaign_id
    )


def graph_friend_interests(
    spark: SparkSession, model: str, user_id: int | None = None, k: int = TOP_K
) -> DataFrame:
    """Query the graph model for the products that a user's friends interacted with most."""
    graph = _open_snapshot(spark, model)
    edges = build_friend_edges(graph["FRIENDSHIP"])
    return recommendations.friend_interest_recommendations(
        graph["INTERACTED_WITH"], graph["product"], edges, k, user_id
    )


def graph_search(
    spark: SparkSession, model: str, keywords: str = KEYWORDS
) -> DataFrame:
    """Query the graph model for product nodes ranked by the BM25 score of their category code."""
    products = _open_snapshot(spark, model)["product"]
    hits = search.bm25_scores(
        search.build_postings(products), search.create_query_df(spark, keywords)
    )
    return _sort_by_score(
        hits.join(products, "product_pk").select("product_pk", "brand", "score")
    )


def index_search(
    spark: SparkSession, model: str, keywords: str = KEYWORDS
) -> DataFrame:
    """Rank product keys by BM25, reading only the keywords' postings from the inverted index."""
    index = _open_snapshot(spark, model)
    postings = search.filter_postings(index["postings"], keywords)
    hits = search.bm25_scores(
        postings, search.create_query_df(spark, keywords), index["corpus"]
    )
    return _sort_by_score(hits.drop("query_id"))


def run_sql(spark: SparkSession, model: str, query: str) -> DataFrame:
    """Register a stored model's tables as views of the same name and run a Spark SQL query."""
    _open_snapshot(spark, model).register_views()
    return spark.sql(query)


def _open_snapshot(spark: SparkSession, model: str) -> Snapshot:
    return TableStore(spark, model).snapshot()


def _sort_by_score(hits: DataFrame) -> DataFrame:
    return hits.orderBy(F.desc("score"), "product_pk")
