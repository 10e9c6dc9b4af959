"""Logistic regression on named feature columns, with evaluation on held-out pairs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, exp, lit, map_from_arrays, when

# Pairs whose id is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

_REGULARIZATION = 0.005
# Spark sums partial gradients in nondeterministic order. Rounding the weights makes training reproducible.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights by feature name, evaluated as a column expression and stored as a single row."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], intercept: bool = True
    ) -> "LogisticModel":
        """Fit to the boolean ``label`` column. If either class is missing, the model always predicts 0.5."""
        if examples.select("label").distinct().count() < 2:
            return cls({})
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        estimator = LogisticRegression(
            regParam=_REGULARIZATION, fitIntercept=intercept, maxIter=30, tol=1e-4
        )
        fitted = estimator.fit(
            assembled.select("features", col("label").cast("double"))
        )
        weights = [
            round(float(weight), _WEIGHT_DECIMALS) for weight in fitted.coefficients
        ]
        return cls(
            dict(zip(features, weights)), round(fitted.intercept, _WEIGHT_DECIMALS)
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "LogisticModel":
        """Deserialize a model from the output of :meth:`to_frame`."""
        return cls(**model_df.first().asDict())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        return spark.range(0, 1, numPartitions=1).select(
            weights.cast("map<string,double>").alias("weights"),
            lit(self.intercept).alias("intercept"),
        )

    def log_odds(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        terms = [
            weight * col(feature) for feature, weight in sorted(self.weights.items())
        ]
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return 1 / (1 + exp(-self.log_odds()))


def assign_split(id_column: str) -> Column:
    """Return ``test`` for held-out ids and ``train`` otherwise."""
    return when(col(id_column) % HOLDOUT_MODULUS == 0, "test").otherwise("train")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of ``predicted`` and the rule-based ``baseline`` on the ``test`` split."""
    return predictions.filter(col("split") == "test").agg(
        count("*").alias("test_pairs"),
        avg((col("predicted") == col("label")).cast("int")).alias("model_accuracy"),
        avg((col("baseline") == col("label")).cast("int")).alias("baseline_accuracy"),
    )
