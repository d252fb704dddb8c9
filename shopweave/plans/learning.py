"""Jobs that train and save a model, predict with the saved copy and store evaluation metrics."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.analytics.trials import trial_outcomes
from shopweave.functions.measures import timestamp_or_now
from shopweave.learning import opens, tastes, uplift
from shopweave.model.clean import CleanData
from shopweave.operators.lineage import materialize, materialize_split
from shopweave.plans.defaults import HOLDOUT_FROM, TOP_K
from shopweave.sources.raw import RawInputs
from shopweave.sources.store import TableStore

log = logging.getLogger(__name__)

EVALUATION = "evaluation"


def learned_product_recommendations(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend unseen products from each user's own events, including for users without friends.

    Evaluated by hit rate on the holdout events, compared with a popularity baseline.
    """
    events = RawInputs(spark, source).events
    is_train = F.col("event_time") < timestamp_or_now(holdout_from)
    model = tastes.train(events.filter(is_train), TableStore(spark, location))
    recommendations = materialize(tastes.recommend(model, k))
    predictions_by_metric = {
        "hit_rate": recommendations,
        "baseline_hit_rate": tastes.recommend_popular(model, k),
    }
    _report_evaluation(
        model.store,
        tastes.hit_rates(model, predictions_by_metric, events.filter(~is_train)),
    )
    return recommendations


def message_open_model(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train an open-probability model on sends before ``holdout_from`` and score the later sends.

    Evaluated by area under the ROC curve on the holdout sends.
    """
    data = CleanData.read(spark, source)
    features = opens.build_send_features(data.sends, data.raw.campaigns)
    train_df, holdout_df = materialize_split(
        features, F.col("sent_at") < timestamp_or_now(holdout_from)
    )
    model = opens.train(train_df, TableStore(spark, location))
    predictions = materialize(opens.score(holdout_df, model))
    _report_evaluation(model.store, opens.area_under_roc(predictions))
    return predictions


def campaign_uplift_model(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    as_of: str | None = None,
    min_uplift: float = 0.01,
) -> DataFrame:
    """Estimate the uplift in each user's purchase probability from a bulk message.

    The latest completed decision period is held out, along with the one whose outcome window
    overlaps it. Evaluation compares predicted and observed uplift for the latest completed period.
    """
    data = CleanData.read(spark, source)
    as_of = as_of or f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
    decisions = materialize(
        uplift.build_decisions(
            data.campaign_sends, data.distinct_events, data.friends, as_of
        )
    )
    model = uplift.train(decisions.filter("weeks_ago > 3"), TableStore(spark, location))
    estimates = uplift.estimate_uplift(decisions, model)
    _report_evaluation(
        model.store,
        uplift.observed_uplift(estimates.filter("weeks_ago = 2"), min_uplift),
    )
    return _recommend_treatment(estimates.filter("weeks_ago = 0"), min_uplift)


def trial_uplift_model(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    min_uplift: float = 0.03,
) -> DataFrame:
    """Train an uplift model on the randomised trials and recommend a treatment for each known user.

    User features come from pre-trial messages and events. A quarter of the users are held out of
    training, and evaluation compares their predicted and observed uplift.
    """
    data = CleanData.read(spark, source)
    features = materialize(
        uplift.build_lifetime_features(data.sends, data.distinct_events, data.friends)
    )
    outcomes = trial_outcomes(data.raw.trial_audiences, data.raw.trial_orders)
    holdout_df, train_df = materialize_split(
        uplift.build_trial_decisions(outcomes, features),
        F.pmod(F.xxhash64("user_id"), 4) == 0,
    )
    model = uplift.train(train_df, TableStore(spark, location))
    _report_evaluation(
        model.store,
        uplift.observed_uplift(uplift.estimate_uplift(holdout_df, model), min_uplift),
    )
    return _recommend_treatment(
        uplift.estimate_uplift(features.withColumn("messaged", F.lit(False)), model),
        min_uplift,
    )


def _recommend_treatment(estimates: DataFrame, min_uplift: float) -> DataFrame:
    meets_threshold = (F.col("uplift") >= min_uplift).alias("worth_messaging")
    return estimates.select(
        "user_id", "chance_if_messaged", "chance_if_not", "uplift", meets_threshold
    )


def _report_evaluation(store: TableStore, metrics: DataFrame) -> None:
    with store.update() as transaction:
        transaction.write(EVALUATION, metrics)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "evaluation: %s",
            [row.asDict() for row in transaction[EVALUATION].collect()],
        )
