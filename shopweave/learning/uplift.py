"""Estimate the uplift in each user's purchase probability from a bulk message.

History is split into weekly *decision points*. For each user and decision point, the features cover
the previous four weeks, the treatment is a bulk message within the next week, and the outcome is a
shop purchase within the next two. Trigger and transactional messages are not treatments, because
they are caused by the user's own shopping. A single regression with separate slopes for treated and
untreated users then predicts both purchase probabilities from each user's current features.

Regular sends are not randomized, so the difference is causal only to the extent that the features
explain treatment assignment. This caveat does not apply to ``build_trial_decisions``, which uses
randomized assignments.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.functions.measures import timestamp_or_now, seconds_between
from shopweave.learning.classifier import Classifier
from shopweave.model.people import build_friend_edges
from shopweave.operators.joins import mark_matches, skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.stacking import union_all
from shopweave.sources.store import Snapshot, TableStore

_WEEK_SECONDS = 7 * 24 * 3600
_HISTORY_WEEKS = 4
_OUTCOME_WEEKS = 2

_ACTIVITY_FEATURES = [
    "views",
    "carts",
    "purchases",
    "messages",
    "opens",
    "buying_friends",
]
_FEATURES = [*_ACTIVITY_FEATURES, "friends"]
_SHOP_EVENT_CONDITIONS = {
    f"{event_type}s": f"event_type = '{event_type}'"
    for event_type in ("view", "cart", "purchase")
}


def build_decisions(
    sends: DataFrame, events: DataFrame, friends: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Build one row per user and decision point, with features, ``messaged`` and ``bought``.

    ``weeks_ago`` is 0 for the decision point at ``as_of`` and extends back to the user's first
    activity. The outcome windows of the two most recent decision points are incomplete.
    """

    def sum_over_weeks(name: str, start_offset: int, end_offset: int) -> Column:
        in_window = (F.col("age") - F.col("weeks_ago")).between(
            start_offset, end_offset
        )
        return F.coalesce(F.sum(F.when(in_window, F.col(name))), F.lit(0))

    # Explode each weekly aggregate to the decision points whose windows include it. The oldest and
    # undated rows go to every decision point, so inactive weeks also get a row. Each user has only
    # a few aggregate rows per week.
    age, max_age = F.col("age"), F.col("oldest")
    affected_weeks = F.sequence(
        F.greatest(age - _HISTORY_WEEKS + 1, F.lit(0)),
        F.least(age + _OUTCOME_WEEKS, max_age),
    )
    decision_weeks = F.when(age < max_age, affected_weeks).otherwise(
        F.sequence(F.lit(0), max_age)
    )
    return (
        _aggregate_weekly_activity(sends, events, friends, as_of)
        .withColumn(
            "oldest",
            F.coalesce(F.max(age).over(Window.partitionBy("user_id")), F.lit(0)),
        )
        .withColumn("weeks_ago", F.explode(decision_weeks))
        .groupBy("user_id", "weeks_ago")
        .agg(
            *(
                F.log1p(sum_over_weeks(name, 0, _HISTORY_WEEKS - 1)).alias(name)
                for name in _ACTIVITY_FEATURES
            ),
            F.expr("log1p(nvl(sum(friends), 0)) AS friends"),
            (sum_over_weeks("treatments", -1, -1) > 0).alias("messaged"),
            (sum_over_weeks("purchases", -_OUTCOME_WEEKS, -1) > 0).alias("bought"),
        )
    )


def build_lifetime_features(
    sends: DataFrame, events: DataFrame, friends: DataFrame
) -> DataFrame:
    """Compute the same features as ``build_decisions`` over each known user's full history."""
    event_counts = materialize(
        events.groupBy("user_id").agg(*_conditional_counts(_SHOP_EVENT_CONDITIONS))
    )
    buyers = event_counts.filter("purchases > 0").selectExpr("user_id AS friend_id")
    edges = mark_matches(build_friend_edges(friends, self_pairs=False), buyers, "buys")
    count_dfs = [
        event_counts,
        sends.groupBy("user_id").agg(
            *_conditional_counts({"messages": "true", "opens": "is_opened"})
        ),
        edges.groupBy("user_id").agg(
            *_conditional_counts({"friends": "true", "buying_friends": "buys"})
        ),
    ]
    feature_exprs = (
        F.expr(f"log1p(nvl(sum({name}), 0)) AS {name}") for name in _FEATURES
    )
    return union_all(count_dfs).groupBy("user_id").agg(*feature_exprs)


def build_trial_decisions(outcomes: DataFrame, user_features: DataFrame) -> DataFrame:
    """Build decision rows from randomized assignments. Features are 0 for users with no history."""
    assignments = outcomes.selectExpr("user_id", "NOT held_out AS messaged", "bought")
    return skew_join(assignments, user_features, "user_id", "left").fillna(
        0.0, _FEATURES
    )


def train(past_decisions: DataFrame, store: TableStore) -> Snapshot:
    """Fit the model on decision rows with known outcomes and save it."""
    features = [*_FEATURES, "messaged", *(f"messaged_{name}" for name in _FEATURES)]
    with store.replace() as draft:
        Classifier.fit(
            _with_interaction_terms(past_decisions), features, "bought"
        ).save(draft)
    return store.snapshot()


def estimate_uplift(decisions: DataFrame, model: Snapshot) -> DataFrame:
    """Add purchase probabilities with and without a message, and their difference as ``uplift``."""
    classifier = Classifier.load(model)
    df = decisions.withColumnRenamed("messaged", "_actual")
    for output_col, messaged in (
        ("chance_if_messaged", True),
        ("chance_if_not", False),
    ):
        df = classifier.with_probability(
            _with_interaction_terms(df.withColumn("messaged", F.lit(messaged))),
            output_col,
        )
    return df.withColumn("messaged", F.col("_actual")).selectExpr(
        *decisions.columns,
        "chance_if_messaged",
        "chance_if_not",
        "chance_if_messaged - chance_if_not AS uplift",
    )


def observed_uplift(estimates: DataFrame, min_uplift: float) -> DataFrame:
    """Compare predicted and observed uplift on holdout rows above and below ``min_uplift``."""
    treatment_rate = F.expr("avg(int(bought)) FILTER (WHERE messaged)")
    control_rate = F.expr("avg(int(bought)) FILTER (WHERE NOT messaged)")
    return estimates.groupBy(
        (F.col("uplift") >= min_uplift).alias("worth_messaging")
    ).agg(
        F.count("*").alias("decisions"),
        F.avg("uplift").alias("predicted_uplift"),
        (treatment_rate - control_rate).alias("observed_uplift"),
    )


def _aggregate_weekly_activity(
    sends: DataFrame, events: DataFrame, friends: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Count activity by user and ``age`` (whole weeks before ``as_of``; null for friend counts)."""

    def count_by_week(df: DataFrame, time_col: str, **conditions: str) -> DataFrame:
        age = F.floor(
            seconds_between(F.col(time_col), timestamp_or_now(as_of)) / _WEEK_SECONDS
        ).cast("int")
        history_df = df.filter(F.col(time_col) < timestamp_or_now(as_of))
        return history_df.groupBy("user_id", age.alias("age")).agg(
            *_conditional_counts(conditions)
        )

    event_counts = materialize(
        count_by_week(events, "event_time", **_SHOP_EVENT_CONDITIONS)
    )
    sends = materialize(
        sends.select(
            "user_id", "campaign_type", "sent_at", "is_opened", "opened_first_time_at"
        )
    )
    edges = build_friend_edges(friends, self_pairs=False)
    buyers = event_counts.filter("purchases > 0").selectExpr(
        "user_id AS friend_id", "age"
    )
    buying_friends = skew_join(edges, buyers, "friend_id")
    return union_all(
        [
            event_counts,
            count_by_week(
                sends, "sent_at", messages="true", treatments="campaign_type = 'bulk'"
            ),
            count_by_week(sends, "opened_first_time_at", opens="is_opened"),
            buying_friends.groupBy("user_id", "age").agg(
                F.count("*").alias("buying_friends")
            ),
            edges.groupBy("user_id").agg(F.count("*").alias("friends")),
        ]
    )


def _conditional_counts(conditions: dict[str, str]) -> list[Column]:
    return [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]


def _with_interaction_terms(decisions: DataFrame) -> DataFrame:
    return decisions.withColumns(
        {f"messaged_{name}": F.expr(f"IF(messaged, {name}, 0)") for name in _FEATURES}
    )
