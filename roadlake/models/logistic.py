"""Logistic regression on categorical features.

The features have low cardinality, so training rows are pre-aggregated by feature combination and
the optimiser iterates over the weighted combinations instead of every row. Feature hashing maps
each term, such as `weather=Chuva`, to a weight, so model size is independent of cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    exp,
    lit,
    map_from_arrays,
    unwrap_udt,
)

from roadlake.workspace import materialized

_WEIGHTS_PER_CLASS = 2**15
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one intercept and one row of `weights` per class seen in training."""

    features: Mapping[str, Column]
    classes: list
    intercepts: np.ndarray
    weights: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add `chances`, a map of class to probability, and `likeliest`, the predicted class."""
        # Score manually: the MLlib model references the session and cannot be serialized to tasks
        # once that session has observed any metrics.
        df = _hash_features(df.withColumn("terms", _feature_terms(self.features)))
        log_odds = []
        for i, (intercept, weights) in enumerate(zip(self.intercepts, self.weights)):
            name = f"weighted_{i}"
            scaler = ElementwiseProduct(
                scalingVec=weights, inputCol="features", outputCol=name
            )
            df = scaler.transform(df)
            terms = unwrap_udt(name)["values"]
            log_odds.append(
                aggregate(terms, lit(intercept), lambda acc, term: acc + term)
            )

        classes = lit(self.classes)
        scores = col("log_odds")
        max_score = array_max("log_odds")
        odds = [exp(scores[i] - max_score) for i in range(len(self.classes))]
        return df.withColumn("log_odds", array(*log_odds)).withColumns(
            {
                "chances": map_from_arrays(
                    classes, array(*(x / sum(odds) for x in odds))
                ),
                "likeliest": classes[array_position(scores, max_score) - 1],
            }
        )


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column, default: object
) -> LogisticModel:
    """Fit a model for a low-cardinality `label`. If `df` is empty, the model predicts `default`."""
    counts = df.groupBy(
        _feature_terms(features).alias("terms"), label.alias("class")
    ).count()
    with materialized(counts, "examples") as train_df:
        class_counts = dict(train_df.groupBy("class").sum("count").collect())
        classes = sorted(class_counts)
        if len(classes) < 2:
            zero_weights = np.zeros((1, _WEIGHTS_PER_CLASS))
            return LogisticModel(
                features, classes or [default], np.zeros(1), zero_weights
            )

        class_index = array_position(lit(classes), col("class")) - 1
        # The L2 penalty (a Gaussian prior) shrinks rare terms' weights and weakens with more data.
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=_PRIOR_PRECISION / sum(class_counts.values()),
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(_hash_features(train_df).withColumn("label", class_index))
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray()
    return LogisticModel(features, classes, intercepts, weights)


def _feature_terms(features: Mapping[str, Column]) -> Column:
    items = features.items()
    return array(
        *(concat_ws("=", lit(name), value.cast("string")) for name, value in items)
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_WEIGHTS_PER_CLASS
    )
    return hasher.transform(df)
