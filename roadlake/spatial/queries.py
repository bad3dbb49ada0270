"""Spatial queries over the accident extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import dataset
from roadlake.spatial import bases, grid, locations, roads, secondary, towns


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and deaths per grid cell at three zoom levels."""
    return grid.compute_grid_density(dataset.silver(spark, data_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with high accident counts into zones."""
    return grid.find_dense_zones(dataset.silver(spark, data_dir))


def black_spot_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten non-overlapping 5 km road segments by accident count."""
    return roads.rank_road_segments(
        dataset.load_silver_with_road_markers(spark, data_dir)
    )


def time_since_last_fatal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident with its road's last fatal accident time and rolling 30-day count."""
    return roads.compute_recent_road_history(dataset.silver(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents within one hour and one kilometre post of an earlier accident."""
    return secondary.find_secondary_accidents(
        dataset.load_silver_with_road_markers(spark, data_dir)
    )


def misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents more than 100 km from their town's median coordinates."""
    return towns.find_location_outliers(dataset.silver(spark, data_dir))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair coordinates with a missing sign or separator, or swapped latitude and longitude."""
    return towns.repair_coordinates(dataset.load_complete_bronze(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from accidents at the same or a nearby kilometre post."""
    return locations.impute_coordinates(
        dataset.load_silver_with_road_markers(spark, data_dir)
    )


def fill_missing_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing highways from the nearest accident within 1 km."""
    return locations.suggest_highways(dataset.silver(spark, data_dir))


def double_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that are likely duplicate reports of the same accident."""
    return locations.group_duplicate_reports(dataset.silver(spark, data_dir))


def rescue_base_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 rescue base sites by clustering accident coordinates."""
    return bases.place_bases(dataset.silver(spark, data_dir))
