"""A persisted logistic regression model over categorical features, shared by the scoring jobs."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.times import seconds_between
from attribution_audit.sinks.versions import VersionStore

# Default size of the hashed feature vector. A few times the number of sites is enough to avoid most
# hash collisions.
NUM_HASHED_FEATURES = 1 << 18

# Training stops only when an iteration's relative improvement in loss falls below this tolerance.
TOLERANCE = 1e-4
_NO_ITERATION_LIMIT = (1 << 31) - 1


def delay_bucket(start_col: str, end_col: str) -> Column:
    """Bucket the delay between two time columns on a base-4 log scale. Negative delays map to -1."""
    delay = seconds_between(start_col, end_col)
    return F.when(delay < 0, -1).otherwise(F.floor(F.log2(delay + 1) / 2))


class Classifier:
    """A binary classifier stored under ``path`` that uses the categorical features in ``traits``.

    Each feature value has a coefficient with a Gaussian prior of the given variance, so rare values shrink
    towards the average and unseen values have no effect. Null is treated as its own category.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        traits: Mapping[str, Column],
        prior_variance: float,
        weights: int,
    ) -> None:
        self.versions = VersionStore(spark, path)
        self.traits = traits
        self.prior_variance = prior_variance
        self.weights = weights

    def train(self, df: DataFrame, label_col: str) -> None:
        """Fit and save the model. Fall back to the smoothed positive rate if either class is missing."""
        num_examples, num_positives = df.agg(
            F.count("*"), F.count_if(label_col)
        ).first()
        version = self.versions.next_folder()
        is_fitted = 0 < num_positives < num_examples
        if is_fitted:
            # Collapse rows with identical features and label into one weighted example.
            training_df = df.groupBy(
                *self._trait_values(), F.col(label_col).cast("double").alias("label")
            ).count()
            regression = LogisticRegression(
                weightCol="count",
                regParam=1 / (self.prior_variance * num_examples),
                standardization=False,
                tol=TOLERANCE,
                maxIter=_NO_ITERATION_LIMIT,
            )
            regression.fit(self._hash(training_df, self.weights)).save(
                f"{self.versions.path}/{version}/regression"
            )
        positive_rate = (num_positives + 1) / (num_examples + 2)
        self.versions.complete(
            version,
            [version],
            weights=self.weights,
            is_fitted=is_fitted,
            share=positive_rate,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability predicted by the saved model."""
        metadata = self.versions.require_latest()
        if not metadata["is_fitted"]:
            return df.withColumn("score", F.lit(metadata["share"]))
        model = LogisticRegressionModel.load(
            f"{self.versions.path}/{metadata['live'][0]}/regression"
        )
        scored = model.transform(
            self._hash(df.select("*", *self._trait_values()), metadata["weights"])
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def _trait_values(self) -> list[Column]:
        """Encode each feature as a non-null string: ``name=value``, or just the name if the value is null."""
        return [
            F.concat_ws("=", F.lit(name), feature.cast("string")).alias(f"trait_{name}")
            for name, feature in self.traits.items()
        ]

    def _hash(self, df: DataFrame, weights: int) -> DataFrame:
        columns = [f"trait_{name}" for name in self.traits]
        return FeatureHasher(
            numFeatures=weights, inputCols=columns, outputCol="features"
        ).transform(df)


def evaluate_predictions(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of evaluation metrics for ``score``: ROC AUC, mean squared error and calibration."""
    predictions = scored.select("score", F.col(label_col).cast("double").alias("label"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        predictions
    )
    return predictions.agg(
        F.count("*").alias("scored_rows"),
        F.when(F.min("label") < F.max("label"), roc_auc).alias("roc_area"),
        F.avg((F.col("score") - F.col("label")) ** 2).alias("mean_squared_error"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("true_share"),
    )
