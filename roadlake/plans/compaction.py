"""Compact the small files that repeated appends leave in the bronze table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, greatest, lit, pmod
from pyspark.sql.types import StructType

from roadlake.functions.columns import row_position_hash
from roadlake.operators.joins import join_lookup
from roadlake.plans.lake import read_bronze
from roadlake.schema import BRONZE_PARTITIONS, BRONZE_SCHEMA
from roadlake.sources.tables import (
    recover_pending_rewrites,
    read_table,
    rewrite_partitions,
)
from roadlake.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def compact_bronze_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the multi-file bronze partitions whose average file size is below half the target.

    Rows are unchanged and other partitions are untouched. An interrupted run loses no data, and a
    rerun completes it. Returns `row_count`, `files_before` and `files_after` per partition.
    """
    recover_pending_rewrites(spark, path, BRONZE_PARTITIONS)
    bronze = read_bronze(spark, path)
    stats_before = materialize(
        _get_partition_sizes(spark, path, target_bytes), "partition-sizes"
    )

    file_count = col("files_before")
    target_file_count = greatest(F.round("full_files").cast("int"), lit(1))
    fragmented_partitions = stats_before.filter(
        (file_count > 1) & (file_count > 2 * col("full_files"))
    ).select(*BRONZE_PARTITIONS, target_file_count.alias("_files"))
    (num_output_files,) = fragmented_partitions.agg(F.sum("_files")).first()
    if num_output_files:
        rewrite_partitions(
            _repartition_for_compaction(
                bronze, fragmented_partitions, num_output_files
            ),
            path,
            BRONZE_PARTITIONS,
        )

    stats_after = (
        read_table(spark, path, bronze.schema)
        .groupBy(*BRONZE_PARTITIONS)
        .agg(
            count("*").alias("row_count"),
            countDistinct("_metadata.file_path").alias("files_after"),
        )
    )
    report = join_lookup(stats_after, stats_before, BRONZE_PARTITIONS)
    return report.select(*BRONZE_PARTITIONS, "row_count", "files_before", "files_after")


def _get_partition_sizes(
    spark: SparkSession, path: str, target_bytes: int
) -> DataFrame:
    """Return each partition's file count and its size in units of `target_bytes` (`full_files`).

    Uses only the file listing, without reading file contents.
    """
    partition_fields = [BRONZE_SCHEMA[name] for name in BRONZE_PARTITIONS]
    schema = StructType([*StructType.fromDDL(_FILE_COLUMNS), *partition_fields])
    listing = spark.read.format("binaryFile").schema(schema).load(path)
    return listing.groupBy(*BRONZE_PARTITIONS).agg(
        count("*").alias("files_before"),
        (F.sum("length") / target_bytes).alias("full_files"),
    )


def _repartition_for_compaction(
    bronze: DataFrame, fragmented_partitions: DataFrame, num_output_files: int
) -> DataFrame:
    """Distribute each fragmented partition's rows evenly across `_files` files, one task per file.

    Output files are numbered globally across partitions, so the target size bounds each task's input.
    """
    hashed_df = bronze.withColumn("_place", row_position_hash())
    cumulative_files = F.sum("_files").over(Window.orderBy(*BRONZE_PARTITIONS))
    file_offsets = fragmented_partitions.withColumn(
        "_first_file", cumulative_files - col("_files")
    )
    file_index = col("_first_file") + pmod("_place", "_files")
    return (
        join_lookup(hashed_df, file_offsets, BRONZE_PARTITIONS)
        .repartitionById(num_output_files, file_index.cast("int"))
        .drop("_place", "_files", "_first_file")
    )
