"""Bounded training samples, and logistic regression for calibrating scores into probabilities."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64


def stratified_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by `key` hash, roughly balanced across non-null `label` values.

    Adds `weight`, the inverse sampling probability, and `draw`, the value used to select the row.
    """
    labelled = df.filter(col("label").isNotNull())
    counts = dict(labelled.groupBy("label").count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label")

    weights = {
        label: max(1.0, count * len(counts) / max_rows)
        for label, count in counts.items()
    }
    weight_map = create_map(*map(lit, chain.from_iterable(weights.items())))
    weight = weight_map[col("label")] if weights else lit(1.0)
    draw = pmod(xxhash64("key"), lit(2**52)) / 2**52 * weight
    sampled = labelled.withColumns({"weight": weight, "draw": draw}).filter(
        col("draw") < 1
    )
    return sampled.orderBy("draw").limit(max_rows)


def collect_sample(sample: DataFrame) -> pa.RecordBatch:
    """Collect a bounded sample, sorted by `draw` and `text` for a deterministic order."""
    table = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps; return coefficients, intercept last."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    signed_labels = np.where(labels, 1.0, -1.0)

    def loss(coefficients: np.ndarray) -> float:
        log_loss = sample_weight @ np.logaddexp(
            0, -signed_labels * (design_matrix @ coefficients)
        )
        return log_loss + l2_penalty * coefficients @ coefficients / 2

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = predict_logistic(features, coefficients)
        gradient = (
            design_matrix.T @ (sample_weight * (probs - labels))
            + l2_penalty * coefficients
        )
        hessian = (
            design_matrix.T * (sample_weight * probs * (1 - probs))
        ) @ design_matrix
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(gradient)), gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(6)), key=loss
        )
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def predict_logistic(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Predict positive-class probabilities using coefficients from `fit_logistic`."""
    return (1 + np.tanh((features @ coefficients[:-1] + coefficients[-1]) / 2)) / 2
