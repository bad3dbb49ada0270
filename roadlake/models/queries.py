"""Model queries that train on a data directory's extract through 2023 and score later years."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import dataset
from roadlake.models import accident_types, anomalies, forecast, outcomes
from roadlake.operators.layers import apply_types

FIRST_SCORED_YEAR = 2024


def fatal_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent accident was fatal."""
    return outcomes.score_fatal_risk(dataset.silver(spark, data_dir), FIRST_SCORED_YEAR)


def severity_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity for accidents with the placeholder label, without using casualty counts."""
    unrepaired = apply_types(dataset.load_complete_bronze(spark, data_dir))
    return outcomes.predict_severity(unrepaired, FIRST_SCORED_YEAR)


def accident_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing accident types from the report text and circumstances."""
    return accident_types.predict_types(
        dataset.bronze(spark, data_dir), FIRST_SCORED_YEAR
    )


def monthly_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly accident counts for each state."""
    return forecast.forecast_months(dataset.silver(spark, data_dir), FIRST_SCORED_YEAR)


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each silver row for anomalies in its counts, location, time and type."""
    return anomalies.score_anomalies(dataset.silver(spark, data_dir))
