"""Loaders for a data directory's input tables (`<name>.parquet`) and views of the raw extract."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import schema
from roadlake.operators import layers
from roadlake.sources.tables import read_table, stream_table

TABLE_SCHEMAS = {
    "accidents_raw": schema.RAW_SCHEMA,
    "accident_updates": schema.FEED_SCHEMA,
    "landing_files": schema.LANDING_FILES_SCHEMA,
    "landing_lines": schema.LANDING_LINES_SCHEMA,
    "archive_files": schema.ARCHIVE_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_table(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source requires a directory or a glob. This glob also matches a single file.
    return stream_table(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])


def load_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full raw extract, with one row of strings per source line."""
    return table(spark, data_dir, "accidents_raw")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed of late-arriving reports, corrections and withdrawals."""
    return table(spark, data_dir, "accident_updates")


def landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the landing directory's file listing and the lines of those files."""
    return table(spark, data_dir, "landing_files"), table(
        spark, data_dir, "landing_lines"
    )


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract and transform it to bronze."""
    return layers.to_bronze(load_raw_extract(spark, data_dir))


def load_complete_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze rows that qualify for silver, before label repair and type casting."""
    return layers.to_complete_bronze(load_raw_extract(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract and transform it to silver."""
    return layers.raw_to_silver(load_raw_extract(spark, data_dir))


def load_silver_with_road_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver rows that have a highway, a `marker` and a `post`."""
    return layers.to_road_silver(load_complete_bronze(spark, data_dir))
