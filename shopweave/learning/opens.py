"""Predict a message's open probability from features available at send time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopweave.concurrency import run_concurrently
from shopweave.learning.classifier import Classifier
from shopweave.model.campaigns import build_campaign_lookup
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize
from shopweave.operators.ordered import running_sum
from shopweave.sources.schemas import SUBJECT_FEATURES
from shopweave.sources.store import Snapshot, TableStore

_CAMPAIGN_KEY = ["campaign_id", "message_type"]
_SUBJECT_FLAGS = [f"subject_with_{feature}" for feature in SUBJECT_FEATURES]

# High-cardinality keys are target-encoded with their historical open rates.
_HISTORY_KEYS = {"user_history": ["user_id"], "campaign_history": _CAMPAIGN_KEY}
_FEATURES = [
    "message_type",
    "channel",
    "email_provider",
    "day_part",
    "subject_size",
    *_SUBJECT_FLAGS,
    *_HISTORY_KEYS,
]

# Smooth each target encoding with this many pseudo-observations at the average open rate.
_PRIOR_SENDS = 4
_NUM_FOLDS = 8


def build_send_features(sends: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each send's ID, timestamp and label, with features of the send and its raw campaign."""
    subject_features = build_campaign_lookup(campaigns).selectExpr(
        *_CAMPAIGN_KEY, *_SUBJECT_FLAGS, "string(subject_length DIV 40) AS subject_size"
    )
    send_features = sends.selectExpr(
        "message_id",
        "sent_at",
        "is_opened IS TRUE AS opened",
        *_CAMPAIGN_KEY,
        "user_id",
        "lower(channel) AS channel",
        "lower(email_provider) AS email_provider",
        "string(hour(sent_at) DIV 6) AS day_part",
    )
    return skew_join(send_features, subject_features, _CAMPAIGN_KEY, "left")


def train(send_features: DataFrame, store: TableStore) -> Snapshot:
    """Fit the model on send features and save it with the target encodings used for scoring.

    Training uses out-of-fold encodings, so a send's own label never leaks into its features.
    Otherwise the regression would overweight the encodings and generalize poorly to new sends.
    """
    train_df = send_features.withColumn(
        "fold", F.pmod(F.xxhash64("message_id"), _NUM_FOLDS)
    )
    (base_rate,) = send_features.selectExpr(
        "(count_if(opened) + 1) / (count(*) + 2)"
    ).first()

    def count_by_fold(name: str) -> DataFrame:
        grouped = train_df.groupBy(*_HISTORY_KEYS[name], "fold")
        return materialize(
            grouped.agg(
                F.expr("count(*) AS sends"), F.expr("count_if(opened) AS opens")
            )
        )

    with store.replace() as draft:
        for name, counts in run_concurrently(
            store.spark, _HISTORY_KEYS, count_by_fold
        ).items():
            keys = _HISTORY_KEYS[name]
            full_encoding = _log_odds_shift(F.sum("opens"), F.sum("sends"), base_rate)
            draft.write(name, counts.groupBy(*keys).agg(full_encoding.alias(name)))

            out_of_fold_encoding = _log_odds_shift(
                _out_of_fold_count("opens", keys),
                _out_of_fold_count("sends", keys),
                base_rate,
            )
            encodings = counts.select(*keys, "fold", out_of_fold_encoding.alias(name))
            train_df = skew_join(train_df, encodings, [*keys, "fold"])
        Classifier.fit(train_df, _FEATURES, "opened").save(draft)
    return store.snapshot()


def score(send_features: DataFrame, model: Snapshot) -> DataFrame:
    """Score sends with a saved model, returning (message_id, opened, probability)."""
    for name, keys in _HISTORY_KEYS.items():
        send_features = skew_join(send_features, model[name], keys, "left")
    scored_df = Classifier.load(model).with_probability(send_features, "probability")
    return scored_df.select("message_id", "opened", "probability")


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, which is null unless both classes are present."""
    counts_by_score = scored_df.groupBy("probability").agg(
        F.expr("double(count_if(opened)) AS hits"),
        F.expr("double(count_if(NOT opened)) AS misses"),
    )
    cumulative_df = running_sum(
        counts_by_score, [], ["probability"], F.col("misses"), "misses_so_far"
    )
    u_statistic = "sum(hits * (misses_so_far - misses / 2))"
    return cumulative_df.selectExpr(
        f"try_divide({u_statistic}, sum(hits) * sum(misses)) AS area_under_roc"
    )


def _out_of_fold_count(count_col: str, keys: list[str]) -> Column:
    """Sum ``count_col`` per key, excluding the current fold."""
    return F.sum(count_col).over(Window.partitionBy(*keys)) - F.col(count_col)


def _log_odds_shift(opens: Column, sends: Column, base_rate: float) -> Column:
    """Return the smoothed log odds of an open relative to the base rate, or 0 with no sends."""
    positive_term = F.log1p(opens / (_PRIOR_SENDS * base_rate))
    negative_term = F.log1p((sends - opens) / (_PRIOR_SENDS * (1 - base_rate)))
    return positive_term - negative_term
