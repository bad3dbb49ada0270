"""Batch jobs over a data directory. Each builds a scratch lake and returns the stored result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadlake import dataset
from roadlake.plans.backfill import backfill_years
from roadlake.plans.clustering import cluster_by_position, read_clustered
from roadlake.plans.gold import build_gold, read_star
from roadlake.plans.lake import (
    Lake,
    build_cleaned,
    build_silver,
    write_bronze,
    write_by_year,
    read_bronze,
    read_bronze_partition,
    read_silver,
)
from roadlake.plans.landing import load_landing
from roadlake.plans.merge import merge_updates, read_merged_silver
from roadlake.plans.quarantine import write_with_quarantine
from roadlake.plans.snapshots import compare_versions, write_snapshot
from roadlake.plans.totals import (
    TOTALS_INPUT_COLUMNS,
    refresh_monthly_totals,
    store_monthly_totals,
)
from roadlake.schema import (
    BRONZE_COLUMNS,
    BRONZE_PARTITIONS,
    BRONZE_SCHEMA,
    SILVER_COLUMNS,
)
from roadlake.sources.archives import LEGACY_ENCODING, read_archives
from roadlake.sources.tables import read_table
from roadlake.workspace import materialize


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full bronze table, reading year and state from the partition paths."""
    return read_bronze(spark, _build_bronze_lake(spark, data_dir).bronze).select(
        *BRONZE_COLUMNS
    )


def write_by_year_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by year and state, and return row counts per partition."""
    bronze = read_bronze(spark, _build_bronze_lake(spark, data_dir).bronze)
    return (
        bronze.groupBy(*BRONZE_PARTITIONS)
        .count()
        .withColumnRenamed("count", "row_count")
    )


def write_by_year_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as Snappy Parquet partitioned by year, and return row counts per partition."""
    silver = read_silver(spark, _build_silver_lake(spark, data_dir).silver)
    return silver.groupBy("ano").count().withColumnRenamed("count", "row_count")


def bronze_partition_read(
    spark: SparkSession, data_dir: str, year: int = 2023, state: str = "MG"
) -> DataFrame:
    """Read the bronze partition for the given year and state."""
    lake = _build_bronze_lake(spark, data_dir)
    return read_bronze_partition(spark, lake.bronze, year, state).select(
        *BRONZE_COLUMNS
    )


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete bronze rows with repaired labels, still in the bronze schema."""
    lake = _build_bronze_lake(spark, data_dir)
    cleaned_path = f"{lake.root}/cleaned"
    build_cleaned(spark, lake.bronze, cleaned_path)
    return read_table(spark, cleaned_path, BRONZE_SCHEMA)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver using only the stored bronze table."""
    lake = _build_bronze_lake(spark, data_dir)
    build_silver(spark, lake.bronze, lake.silver)
    return read_silver(spark, lake.silver).select(*SILVER_COLUMNS)


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records with their rejection reasons."""
    lake = Lake.scratch(spark)
    write_with_quarantine(dataset.load_raw_extract(spark, data_dir), lake.root)
    return read_table(spark, lake.quarantine)


def landing_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted landing files into silver, tagging each row with its `file_id`."""
    lake = Lake.scratch(spark)
    load_landing(*dataset.landing(spark, data_dir), lake.root)
    return read_silver(spark, lake.silver).select("file_id", *SILVER_COLUMNS)


def backfill_archive_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the legacy archives, overwriting the years they cover."""
    lake = _build_silver_lake(spark, data_dir)
    archives = dataset.table(spark, data_dir, "archive_files")
    backfill_years(read_archives(archives, LEGACY_ENCODING), lake.silver)
    return read_silver(spark, lake.silver).select(*SILVER_COLUMNS)


def silver_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into silver and return the merged table."""
    lake = _build_silver_lake(spark, data_dir)
    merge_updates(dataset.feed(spark, data_dir), lake.silver)
    return read_merged_silver(spark, lake.silver).select(*SILVER_COLUMNS, "update_id")


def monthly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per state before and after applying the update feed."""
    path = f"{Lake.scratch(spark).root}/monthly_totals"
    silver = materialize(
        dataset.silver(spark, data_dir).select(*TOTALS_INPUT_COLUMNS), "silver"
    )
    store_monthly_totals(silver, path)
    refresh_monthly_totals(silver, dataset.feed(spark, data_dir), path)
    return read_table(spark, path).drop("ano")


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Write and return a point-in-time snapshot of silver with the updates received by `as_of`."""
    path = Lake.scratch(spark).silver
    write_snapshot(
        dataset.silver(spark, data_dir), dataset.feed(spark, data_dir), as_of, path
    )
    return read_silver(spark, path).select(*SILVER_COLUMNS, "update_id")


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accidents added, removed or changed by merging the update feed into silver."""
    before_path, after_path = (
        _build_silver_lake(spark, data_dir).silver for _ in range(2)
    )
    merge_updates(dataset.feed(spark, data_dir), after_path)
    return compare_versions(
        read_silver(spark, before_path), read_silver(spark, after_path)
    )


def cluster_silver_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver spatially and return the block that each row is stored in."""
    path = _build_silver_lake(spark, data_dir).silver
    cluster_by_position(spark, path)
    output_columns = ("id", "data_inversa", "ano", "latitude", "longitude", "block_no")
    return read_clustered(spark, path).select(*output_columns)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return its facts with the date, town, road and circumstance dimensions."""
    lake = _build_silver_lake(spark, data_dir)
    build_gold(read_silver(spark, lake.silver), lake.gold)
    return read_star(spark, lake.gold)


def _build_bronze_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    write_bronze(dataset.bronze(spark, data_dir), lake.bronze)
    return lake


def _build_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    write_by_year(dataset.silver(spark, data_dir), lake.silver)
    return lake
