"""Build point-in-time snapshots of silver from the feed, and diff two versions."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from roadlake.functions.columns import concat_matching_names
from roadlake.operators.feed import deciding_messages, apply_changes
from roadlake.operators.joins import join_lookup
from roadlake.schema import SILVER_COLUMNS, SILVER_PARTITIONS
from roadlake.sources.tables import write_table
from roadlake.workspace import materialize, materialized


def write_snapshot(
    silver: DataFrame, feed: DataFrame, as_of: datetime, path: str
) -> None:
    """Write a snapshot of silver at `as_of`, treating a naive datetime as UTC.

    `silver` is the baseline built from the extract, before any merge, and is not filtered by time.
    Only messages received by `as_of` are applied, so a report published then can be reproduced.
    """
    cutoff = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    messages_as_of = deciding_messages(feed.filter(col("received_at") <= cutoff))
    with materialized(messages_as_of, "messages") as messages:
        write_table(apply_changes(silver, messages), path, SILVER_PARTITIONS)


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per accident whose silver rows differ between the two versions.

    Duplicate rows are counted, and all null ids are treated as one accident. `change_type` is
    added, removed or changed. For changed accidents, `changed_columns` lists the columns whose set
    of values differs. Rows are compared by 64-bit hashes to avoid shuffling strings.
    """
    is_after = col("is_after")
    combined = before.select(*SILVER_COLUMNS, lit(False).alias("is_after")).union(
        after.select(*SILVER_COLUMNS, lit(True))
    )
    row_hash = _row_hash(*SILVER_COLUMNS).cast("decimal(28,0)")
    accidents = combined.groupBy("id").agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        F.sum(row_hash * when(is_after, 1).otherwise(-1)).alias("balance"),
    )
    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    diff = accidents.filter(col("balance") != 0).withColumn("change_type", change_type)
    diff = materialize(diff.drop("balance"), "changed-accidents")

    changed = diff.filter(col("change_type") == "changed")
    changed_columns = _find_changed_columns(
        join_lookup(combined, changed, ["id"], "left_semi")
    )
    return join_lookup(diff, changed_columns, ["id"], "left").select(
        "id", "change_type", "rows_before", "rows_after", "changed_columns"
    )


def _row_hash(*names: str) -> Column:
    """Hash the named columns along with their null flags, because xxhash64 skips nulls."""
    return xxhash64(*names, *(isnull(name) for name in names))


def _find_changed_columns(df: DataFrame) -> DataFrame:
    hashes = posexplode(array(*map(_row_hash, SILVER_COLUMNS))).alias(
        "column_no", "value"
    )
    is_changed = {
        name: bool_or(col("column_no") == i) for i, name in enumerate(SILVER_COLUMNS)
    }
    return (
        df.select("id", "is_after", hashes)
        .groupBy("id", "column_no", "value")
        .agg((F.min("is_after") == F.max("is_after")).alias("on_one_side"))
        .filter("on_one_side")
        .groupBy("id")
        .agg(concat_matching_names(is_changed).alias("changed_columns"))
    )
