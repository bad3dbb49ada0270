"""Merge the update feed into the stored silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadlake.operators.feed import (
    deciding_messages,
    is_tombstone,
    filter_newer_messages,
    upserts_to_silver,
    apply_changes,
)
from roadlake.operators.joins import join_lookup
from roadlake.plans.lake import read_silver
from roadlake.schema import FEED_SCHEMA, SILVER_PARTITIONS
from roadlake.sources.tables import (
    append_table,
    recover_pending_rewrites,
    has_data,
    read_table,
    rewrite_partitions,
)
from roadlake.workspace import materialized

# Stored under the table directory, where readers ignore it and a full rebuild deletes it.
_TOMBSTONES_DIR = "_feed/withdrawals"


def read_merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver with `update_id`, which is null for rows and partitions never updated."""
    silver = read_silver(spark, path)
    if "update_id" in silver.columns:
        return silver
    return read_table(
        spark, path, StructType([*silver.schema, FEED_SCHEMA["update_id"]])
    )


def merge_updates(feed: DataFrame, silver_path: str) -> list[int]:
    """Apply the feed to the stored table and return the years that were rewritten.

    The winning message for an accident deletes all its stored rows and, if it is a complete upsert,
    inserts one. The latest update per accident is tracked, including tombstones, and messages that
    are not newer are skipped. Feed batches can therefore be split, reordered or replayed safely.
    """
    spark = feed.sparkSession
    tombstones_path = f"{silver_path}/{_TOMBSTONES_DIR}"
    recover_pending_rewrites(spark, silver_path, SILVER_PARTITIONS)
    target = read_merged_silver(spark, silver_path)
    applied = target.filter(col("update_id").isNotNull()).select("id", "update_id")
    if has_data(spark, tombstones_path):
        applied = applied.union(read_table(spark, tombstones_path, applied.schema))

    with materialized(
        filter_newer_messages(deciding_messages(feed), applied), "messages"
    ) as messages:
        rows_to_delete = join_lookup(target, messages.select("id"), ["id"], "left_semi")
        affected_years = rows_to_delete.select("ano").union(
            upserts_to_silver(messages).select("ano")
        )
        years = sorted(row.ano for row in affected_years.distinct().collect())
        if years:
            merged = apply_changes(target.filter(col("ano").isin(years)), messages)
            rewrite_partitions(merged, silver_path, SILVER_PARTITIONS, scope=years)
        # Write tombstones last, so that a retry reapplies the deletes if the run fails earlier.
        tombstones = messages.filter(is_tombstone()).select("id", "update_id")
        if not tombstones.isEmpty():
            append_table(tombstones, tombstones_path)
    return years
