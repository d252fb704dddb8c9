"""Logistic regression over named feature columns, shared by the open and uplift models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.lineage import materialize
from shopweave.operators.stacking import union_all
from shopweave.sources.store import Draft, Snapshot

# Feature hashing avoids collecting a vocabulary. Nulls and unseen values contribute nothing.
_HASHED_FEATURES = 2048


@dataclass(frozen=True)
class Classifier:
    features: Sequence[str]
    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit a model of the probability that the boolean column ``label_col`` is true.

        As in add-one smoothing, one row with null features is added per class. This keeps the odds
        finite when the training data is empty or contains only one class.
        """
        prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label"
        )
        smoothed_df = union_all(
            [train_df.selectExpr(*features, f"double({label_col}) AS label"), prior_df]
        )
        weighted_df = materialize(smoothed_df.groupBy(*smoothed_df.columns).count())
        regression = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
        )
        return cls(features, regression.fit(_hash_features(weighted_df, features)))

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Classifier":
        return cls(
            snapshot.notes["features"],
            LogisticRegressionModel.load(snapshot.artifact("regression")),
        )

    def save(self, draft: Draft) -> None:
        draft.notes["features"] = list(self.features)
        self.regression.save(draft.new_artifact("regression"))

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        scored_df = self.regression.transform(_hash_features(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    ).transform(df)
