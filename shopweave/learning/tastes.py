"""Personalized product recommendations from a Dirichlet-multinomial preference model.

A user first picks a department (the first token of a category code), then a product within it::

    P(product | user) = P(department | user) * P(product | department)

The second factor is the product's share of its department's audience. The first smooths the user's
history with a global prior, whose weight is selected by leave-one-out likelihood. Products rank the
same within a department for every user, so a user's best unseen products are near the top of a few
ranked lists. This gives the exact top k without scoring the entire catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.functions.text import tokenize
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.ordered import add_row_numbers, add_row_numbers_per_key
from shopweave.operators.ranking import keep_first, top_k
from shopweave.operators.stacking import union_with_label
from shopweave.sources.store import Snapshot, TableStore

# Candidate weights for the global prior, as pseudo-counts of products in a user's history.
_PRIOR_WEIGHTS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)

# Users with very long histories need many candidate ranks, generated in chunks of this size.
_RANKS_PER_CHUNK = 4096


def train(events: DataFrame, store: TableStore) -> Snapshot:
    """Train on raw shop events of any type and save the model as four tables."""
    popularity_order = [F.desc("audience"), "product_id"]
    with store.replace() as draft:
        draft.write("seen", events.select("user_id", "product_id").distinct())
        audience_sizes = (
            draft["seen"].groupBy("product_id").agg(F.count("*").alias("audience"))
        )
        products = audience_sizes.join(_infer_departments(events), "product_id")
        ranked_df = add_row_numbers(products, popularity_order, "rank")
        interactions = skew_join(draft["seen"], ranked_df, "product_id")
        tables = {
            "products": add_row_numbers_per_key(
                ranked_df, ["department"], popularity_order, "department_rank"
            ),
            "departments": ranked_df.groupBy("department").agg(
                F.sum("audience").alias("department_audience")
            ),
            "tastes": interactions.groupBy("user_id", "department").agg(
                F.count("*").alias("picks")
            ),
        }
        run_concurrently(
            store.spark, tables, lambda name: draft.write(name, tables[name])
        )
        draft.notes["prior_weight"] = _select_prior_weight(draft)
    return store.snapshot()


def recommend(model: Snapshot, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unseen products as (user_id, place, product_id, score)."""
    products = model["products"]
    preferences = model["tastes"]
    history_sizes = _user_history_sizes(model)
    ranks = _explode_candidate_ranks(preferences, "picks", k, "department_rank")
    department_candidates = skew_join(
        ranks, products, ["department", "department_rank"]
    )
    candidate_cols = ["user_id", "product_id", "department", "audience"]
    candidates = (
        department_candidates.select(*candidate_cols)
        .union(_popular_candidates(model, k).select(*candidate_cols))
        .distinct()
    )

    prior_weight = model.notes["prior_weight"]
    user_affinity = F.expr("nvl(picks, 0) / department_audience")
    prior_affinity = prior_weight / max(model.row_count("seen"), 1)
    scored_df = (
        candidates.join(model["seen"], ["user_id", "product_id"], "left_anti")
        .transform(skew_join, model["departments"], "department")
        .transform(skew_join, preferences, ["user_id", "department"], "left")
        .transform(skew_join, history_sizes, "user_id")
        .withColumn(
            "score",
            F.col("audience")
            * (user_affinity + prior_affinity)
            / (F.col("history") + prior_weight),
        )
    )
    return top_k(scored_df, ["user_id"], [F.desc("score"), "product_id"], k).select(
        "user_id", "place", "product_id", "score"
    )


def recommend_popular(model: Snapshot, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular unseen products for each user, as a baseline."""
    unseen_df = _popular_candidates(model, k).join(
        model["seen"], ["user_id", "product_id"], "left_anti"
    )
    return top_k(unseen_df, ["user_id"], ["rank"], k).select(
        "user_id", "place", "product_id"
    )


def hit_rates(
    model: Snapshot, recommendations: dict[str, DataFrame], holdout_events: DataFrame
) -> DataFrame:
    """Return one row with each method's share of returning users who acted on a recommendation."""
    join_keys = ["user_id", "product_id"]
    interactions = holdout_events.select(*join_keys).distinct()
    known_user_interactions = skew_join(
        interactions, _user_history_sizes(model), "user_id", "left_semi"
    )
    recommended_df = union_with_label(
        {name: df.select(*join_keys) for name, df in recommendations.items()}, "method"
    )
    hit_exprs = (
        F.expr(f"max(int(method <=> '{name}')) AS {name}") for name in recommendations
    )
    user_hits = (
        known_user_interactions.join(recommended_df, join_keys, "left")
        .groupBy("user_id")
        .agg(*hit_exprs)
    )
    return user_hits.agg(
        F.count("*").alias("returning_users"),
        *(F.avg(name).alias(name) for name in recommendations),
    )


def _infer_departments(events: DataFrame) -> DataFrame:
    """Infer each product's department from its most frequent category, as many events lack a code.

    A category with no code in any event is treated as its own department.
    """
    department = F.get(tokenize("category_code"), 0).alias("department")
    event_counts = materialize(
        events.groupBy("product_id", "category_id", "category_code").count()
    )

    def get_most_frequent(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        totals = df.groupBy(key_col, value_col).agg(F.sum("count").alias("total"))
        return keep_first(totals, [key_col], [F.desc("total"), value_col]).drop("total")

    department_counts = event_counts.select("category_id", department, "count").dropna()
    category_departments = get_most_frequent(
        department_counts, "category_id", "department"
    )
    main_categories = get_most_frequent(event_counts, "product_id", "category_id")
    product_departments = skew_join(
        main_categories, category_departments, "category_id", "left"
    )
    return product_departments.selectExpr(
        "product_id", "nvl(department, concat('#', category_id)) AS department"
    )


def _select_prior_weight(model: Snapshot) -> float:
    """Select the prior weight that maximizes the leave-one-out likelihood of user interactions."""
    interaction_count = F.col("picks")
    history_size = F.col("history")
    department_share = F.col("department_audience") / max(model.row_count("seen"), 1)
    log_likelihoods = (
        F.sum(
            interaction_count
            * F.log(
                (interaction_count - 1 + department_share * weight)
                / (history_size - 1 + weight)
            )
        )
        for weight in _PRIOR_WEIGHTS
    )
    preferences = skew_join(model["tastes"], model["departments"], "department")
    joined_df = skew_join(preferences, _user_history_sizes(model), "user_id")
    scores = dict(
        zip(_PRIOR_WEIGHTS, joined_df.agg(*log_likelihoods).first(), strict=True)
    )
    return max(scores, key=lambda weight: scores[weight] or 0.0)


def _user_history_sizes(model: Snapshot) -> DataFrame:
    return model["tastes"].groupBy("user_id").agg(F.sum("picks").alias("history"))


def _popular_candidates(model: Snapshot, k: int) -> DataFrame:
    return skew_join(
        _explode_candidate_ranks(_user_history_sizes(model), "history", k, "rank"),
        model["products"],
        "rank",
    )


def _explode_candidate_ranks(
    df: DataFrame, seen_count_col: str, k: int, rank_col: str
) -> DataFrame:
    """Explode each row into ranks 1 to its seen count plus ``k``, so at least ``k`` are unseen."""
    max_rank = F.col(seen_count_col) + k
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_CHUNK)))
    )
    ranks = F.sequence(
        "_first", F.least(F.col("_first") + (_RANKS_PER_CHUNK - 1), max_rank)
    )
    return (
        chunks.repartition("user_id", "_first")
        .withColumn(rank_col, F.explode(ranks))
        .drop("_first")
    )
