"""The main pipeline: ingest an accident file into bronze, then transform bronze into silver.

Each step fully overwrites its table and reads only the previous step's output. The pipeline is
therefore idempotent: rerunning it, even after an interruption, produces the same two tables.
"""

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from roadlake.functions.severity import has_placeholder_label
from roadlake.operators.layers import clean, to_bronze, to_silver
from roadlake.schema import (
    BRONZE_PARTITIONS,
    BRONZE_SCHEMA,
    REQUIRED_FIELDS,
    SILVER_PARTITIONS,
)
from roadlake.sources import storage
from roadlake.sources.delimited import read_csv
from roadlake.sources.tables import rebalance_partitions, write_table
from roadlake.workspace import create_scratch_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Table paths under a lake's root directory."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that lasts until the application ends."""
        return cls(create_scratch_folder(spark, "lake"))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/car_accidents"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/car_accidents"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/car_accidents"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/audit/deliveries"

    @property
    def labels(self) -> str:
        return f"{self.root}/audit/severity_labels"


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the cleaned rows written and of those that still have the placeholder label."""

    rows: int
    remaining_na_labels: int


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze table with all its source columns, followed by `ano` and `uf`."""
    return _read_layer(spark, path, BRONZE_PARTITIONS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table with all its columns, `ano` last."""
    return _read_layer(spark, path, SILVER_PARTITIONS)


def read_bronze_partition(
    spark: SparkSession, path: str, year: int, state: str
) -> DataFrame:
    """Read one year and state from bronze. If that partition exists, only its files are listed."""
    year_path = f"{path}/ano={year}"
    dir_names = storage.list_names(spark, year_path)
    partition_paths = {unquote(name): f"{year_path}/{name}" for name in dir_names}
    df = _read_layer(spark, path, BRONZE_PARTITIONS, partition_paths.get(f"uf={state}"))
    return df.filter((col("ano") == year) & (col("uf") == state))


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Overwrite the bronze table, partitioned by year and then state."""
    write_table(
        rebalance_partitions(bronze, BRONZE_PARTITIONS), path, BRONZE_PARTITIONS
    )


def write_by_year(cleaned_df: DataFrame, path: str) -> CleaningReport:
    """Overwrite a table with cleaned rows, partitioned by year, counting them during the write.

    No shuffle is needed: each task's rows span few years, so it writes few files.
    """
    observation = Observation()
    observed_df = cleaned_df.observe(
        observation,
        count("*").alias("rows"),
        count_if(has_placeholder_label()).alias("remaining_na_labels"),
    )
    write_table(observed_df, path, SILVER_PARTITIONS)
    report = CleaningReport(**observation.get)
    logger.info("Published %s: %s", path, report)
    return report


def build_bronze(
    spark: SparkSession, source_path: str, bronze_path: str, **dialect: str
) -> None:
    """Load every record of the source file into the bronze table.

    A file whose header is missing a required field is rejected before the table is modified.
    """
    records = read_csv(spark, source_path, **dialect)
    col_names = {name.lower() for name in records.columns}
    missing_fields = [name for name in REQUIRED_FIELDS if name not in col_names]
    if missing_fields:
        raise ValueError(
            f"The header of {source_path} lacks {', '.join(missing_fields)}"
        )
    write_bronze(to_bronze(records), bronze_path)


def build_cleaned(
    spark: SparkSession, bronze_path: str, cleaned_path: str
) -> CleaningReport:
    """Write the complete bronze rows with repaired labels, leaving source columns as strings."""
    return write_by_year(clean(read_bronze(spark, bronze_path)), cleaned_path)


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    km_decimal_comma: bool = False,
) -> CleaningReport:
    """Rebuild the silver table from the bronze table in one pass."""
    silver = to_silver(read_bronze(spark, bronze_path), km_decimal_comma)
    return write_by_year(silver, silver_path)


def run_lake(
    spark: SparkSession,
    source_path: str,
    lake_dir: str,
    km_decimal_comma: bool = False,
    poll_seconds: float = 10,
    timeout_seconds: float | None = None,
    **dialect: str,
) -> CleaningReport:
    """Wait for the source file, then build the lake's bronze and silver tables from it."""
    lake = Lake(lake_dir)
    storage.wait_for_file(spark, source_path, poll_seconds, timeout_seconds)
    build_bronze(spark, source_path, lake.bronze, **dialect)
    return build_silver(spark, lake.bronze, lake.silver, km_decimal_comma)


def _read_layer(
    spark: SparkSession,
    path: str,
    partition_cols: tuple[str, ...],
    partition_path: str | None = None,
) -> DataFrame:
    """Read a table with schema merging and the declared partition column types.

    Without schema merging, a rewrite could drop columns that exist in only some files. Spark infers
    partition types from directory names, incorrectly if all values are null or look numeric.
    """
    reader = spark.read.options(basePath=path, mergeSchema=True)
    inferred_df = reader.parquet(partition_path or path)
    fields = [
        BRONZE_SCHEMA[f.name] if f.name in partition_cols else f
        for f in inferred_df.schema
    ]
    if fields == inferred_df.schema.fields:
        return inferred_df
    return reader.schema(StructType(fields)).parquet(partition_path or path)
