"""Skew-resistant row numbering that avoids sorting all rows of a key in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from roadlake.workspace import materialize


def add_sequence_columns(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add each row's 1-based `position` within its key and the `previous` and `next` order values.

    `key` and `order` must be non-null and unique in combination. Rows are evenly range-partitioned
    by both, so a hot key spans many partitions. Each partition is numbered independently, then
    adjusted with row offsets and boundary values from the other partitions.
    """
    range_partitioned = df.repartitionByRange(key, order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned_df = materialize(range_partitioned, "slices")

    key_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = (
        partitioned_df.groupBy(key, "_slice")
        .agg(
            count("*").alias("size"),
            F.min(order).alias("first"),
            F.max(order).alias("last"),
        )
        .select(
            key,
            "_slice",
            (F.sum("size").over(key_window) - col("size")).alias("_rows_before"),
            lag("last").over(key_window).alias("_value_before"),
            lead("first").over(key_window).alias("_value_after"),
        )
        .filter(col("_value_before").isNotNull() | col("_value_after").isNotNull())
    )

    partition_window = Window.partitionBy(key, "_slice").orderBy(order)
    # Safe to broadcast: only a partition's first and last keys can span partitions, so there are
    # at most two boundary rows per partition.
    return partitioned_df.join(broadcast(boundaries), [key, "_slice"], "left").select(
        *df.columns,
        (row_number().over(partition_window) + coalesce("_rows_before", lit(0))).alias(
            "position"
        ),
        coalesce(lag(order).over(partition_window), "_value_before").alias("previous"),
        coalesce(lead(order).over(partition_window), "_value_after").alias("next"),
    )
