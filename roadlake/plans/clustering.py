"""Cluster the silver table by location so that spatial queries can skip unrelated files.

Each year is split into equal-frequency latitude buckets, and each of those into equal-frequency
longitude buckets. The resulting blocks do not overlap, which makes per-file min/max coordinate
statistics effective for data skipping.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod, size, when

from roadlake.functions.columns import row_position_hash
from roadlake.functions.geo import has_valid_coordinates
from roadlake.operators.joins import join_lookup
from roadlake.plans.lake import read_silver
from roadlake.schema import SILVER_PARTITIONS
from roadlake.sources.tables import recover_pending_rewrites, rewrite_partitions
from roadlake.workspace import Store, scratch_tables


def cluster_by_position(
    spark: SparkSession, path: str, blocks: int = 64, file_rows: int = 1_000_000
) -> None:
    """Rewrite silver clustered by `block_no`: 1 to at most `blocks` for valid coordinates, else 0.

    Each file contains a single block, and large blocks get one file per `file_rows` rows. Rows and
    columns are otherwise unchanged. An interrupted run loses no data, and a rerun completes it.
    """
    recover_pending_rewrites(spark, path, SILVER_PARTITIONS)
    df = read_silver(spark, path).withColumn("_place", row_position_hash())
    num_lat_buckets = math.isqrt(blocks)
    with scratch_tables() as store:
        df = _add_quantile_bucket(
            df, ["ano"], "latitude", num_lat_buckets, "_strip", store
        )
        df = _add_quantile_bucket(
            df,
            ["ano", "_strip"],
            "longitude",
            blocks // num_lat_buckets,
            "_part",
            store,
        )
        block_no = col("_strip") * (blocks // num_lat_buckets) + col("_part") + 1
        df = df.withColumn(
            "block_no", when(has_valid_coordinates(), block_no).otherwise(0)
        )
        repartitioned = _repartition_by_block(df, blocks, file_rows).drop(
            "_place", "_strip", "_part"
        )
        rewrite_partitions(repartitioned, path, SILVER_PARTITIONS)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table with `block_no`, which is null for rows not yet clustered."""
    silver = read_silver(spark, path)
    missing_cols = (
        {} if "block_no" in silver.columns else {"block_no": lit(None).cast("int")}
    )
    return silver.withColumns(missing_cols)


def _add_quantile_bucket(
    df: DataFrame,
    keys: Sequence[str],
    coordinate_col: str,
    num_buckets: int,
    output_col: str,
    store: Store,
) -> DataFrame:
    """Add each row's 0-based index among `num_buckets` equal-frequency buckets of a coordinate."""
    probabilities = [bucket / num_buckets for bucket in range(num_buckets)]
    grouped = df.filter(has_valid_coordinates()).groupBy(*keys)
    boundaries = store(
        grouped.agg(percentile_approx(coordinate_col, probabilities).alias("_cuts")),
        "cuts",
    )
    boundaries_below = F.filter(
        "_cuts", lambda boundary, index: (index > 0) & (boundary < col(coordinate_col))
    )
    return (
        join_lookup(df, boundaries, keys, "left")
        .withColumn(output_col, size(boundaries_below))
        .drop("_cuts")
    )


def _repartition_by_block(df: DataFrame, blocks: int, file_rows: int) -> DataFrame:
    """Repartition so that each block has enough dedicated tasks for its largest year.

    Each task writes one file per year.
    """
    block_sizes = dict(
        df.groupBy("block_no", "ano").count().groupBy("block_no").max("count").collect()
    )
    task_counts = [
        math.ceil(block_sizes.get(block, 0) / file_rows) for block in range(blocks + 1)
    ]
    task_offset, num_tasks = (
        lit(values)[col("block_no")]
        for values in ([0, *accumulate(task_counts)], task_counts)
    )
    return df.repartitionById(
        max(1, sum(task_counts)), (task_offset + pmod("_place", num_tasks)).cast("int")
    )
