"""Report entry points that run on the silver rows of the extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import dataset
from roadlake.functions.columns import row_position_hash
from roadlake.operators.layers import raw_to_silver
from roadlake.reports import estimates, rankings, summaries, trends


def state_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents, casualties and fatality percentage by year and state, with subtotals."""
    return summaries.roll_up_by_year_and_state(dataset.silver(spark, data_dir))


def severity_by_accident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate accident type and severity for each year."""
    return summaries.count_severity_by_type(dataset.silver(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's accidents and deaths by weekday and hour."""
    return summaries.summarise_by_weekday_and_hour(dataset.silver(spark, data_dir))


def fatality_percentage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the percentage of people killed in fatal accidents, per accident type."""
    return summaries.compute_fatality_quantiles(dataset.silver(spark, data_dir))


def fatal_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fatal accident rates for frequent type, cause, weather and daylight combinations."""
    return summaries.find_frequent_factor_combinations(dataset.silver(spark, data_dir))


def deadliest_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten roads with the most deaths in each year."""
    return rankings.rank_deadliest_roads(dataset.silver(spark, data_dir))


def worst_accidents_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most severe fatal accidents per state and year, including ties."""
    return rankings.rank_accidents_by_severity(dataset.silver(spark, data_dir))


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly accidents per state with year-over-year change and year-to-date deaths."""
    return trends.compute_monthly_trend(dataset.silver(spark, data_dir))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a state's accident count far exceeds its trailing four-week baseline."""
    return trends.detect_daily_spikes(dataset.silver(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of accident ids, positions and towns per year."""
    return estimates.estimate_distinct(dataset.silver(spark, data_dir))


def approx_km_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kilometre quartiles that split each road into patrol sectors by accident count."""
    return estimates.estimate_marker_quartiles(
        dataset.load_silver_with_road_markers(spark, data_dir)
    )


def frequent_road_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kilometre posts with at least 0.1% of all accidents."""
    return estimates.find_frequent_posts(
        dataset.load_silver_with_road_markers(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty rows per state and year for manual review."""
    raw_with_position = dataset.load_raw_extract(spark, data_dir).withColumn(
        "place", row_position_hash()
    )
    return estimates.stratified_sample(raw_to_silver(raw_with_position), place="place")
