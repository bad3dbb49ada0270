"""Streaming query helpers, and sinks that are idempotent when Spark replays a batch on restart."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, year
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadlake.functions.dates import month_start, utc_day
from roadlake.operators.joins import never_broadcast
from roadlake.settings import tuned
from roadlake.sources.tables import (
    append_table,
    recover_pending_rewrites,
    rebalance_partitions,
    has_data,
    read_partitions,
    read_table,
    rewrite_partitions,
    write_table,
)
from roadlake.workspace import materialized

POLL_INTERVAL = "10 seconds"
MESSAGE_PARTITION = "received_month"

_YEAR_COLUMN = "ano"
_STATE_PARTITIONS = 8
# Concurrent config overrides from two threads could leave the session with the overridden value.
_QUERY_START_LOCK = threading.Lock()


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a query that stops after the available input if `available_now`, or keeps polling."""
    trigger = (
        {"availableNow": True} if available_now else {"processingTime": POLL_INTERVAL}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`, which must be idempotent."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return start(writer, checkpoint, available_now)


def start_daily_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    path: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a table. The last key must be a date.

    The number of dates bounds the state, so there is no watermark and late rows are never dropped.
    Each batch is materialized first and then rewrites only the affected year partitions. Read the
    table with `read_totals`.
    """
    with_year_df = totals_df.withColumn(_YEAR_COLUMN, year(keys[-1]))
    writer = with_year_df.writeStream.foreachBatch(
        lambda batch_df, _: _upsert_totals(batch_df, keys, path)
    )
    # A cluster's thousands of shuffle partitions would each become a state store and a file.
    partition_override = tuned(
        totals_df.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    )
    with _QUERY_START_LOCK, partition_override:
        return start(writer.outputMode("update"), checkpoint, available_now)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `start_daily_totals`."""
    return read_table(spark, path).drop(_YEAR_COLUMN)


def append_deduplicated(messages_df: DataFrame, path: str) -> None:
    """Deduplicate messages and append those whose `update_id` is not already in the table.

    Deduplicating against the target table needs no executor state, however far apart duplicates
    arrive. Duplicates match on every column, including `received_at`, so only the months and the
    `update_id` range covered by the batch need to be scanned.
    """
    spark = messages_df.sparkSession
    messages_df = messages_df.withColumn(
        MESSAGE_PARTITION, month_start(utc_day("received_at"))
    )
    new_df = messages_df.distinct()
    if has_data(spark, path):
        months, min_update_id, max_update_id = messages_df.agg(
            collect_set(MESSAGE_PARTITION), F.min("update_id"), F.max("update_id")
        ).first()
        existing_df = read_table(spark, path, messages_df.schema).filter(
            col(MESSAGE_PARTITION).isin(months)
            & col("update_id").between(min_update_id, max_update_id)
        )
        new_df = new_df.join(never_broadcast(existing_df), "update_id", "left_anti")
    append_table(
        rebalance_partitions(new_df, [MESSAGE_PARTITION]), path, [MESSAGE_PARTITION]
    )


def _upsert_totals(batch_df: DataFrame, keys: Sequence[str], path: str) -> None:
    spark = batch_df.sparkSession
    recover_pending_rewrites(spark, path, [_YEAR_COLUMN])
    if not has_data(spark, path):
        write_table(
            rebalance_partitions(batch_df, [_YEAR_COLUMN]), path, [_YEAR_COLUMN]
        )
        return
    with materialized(batch_df, "changed-totals") as updates_df:
        (years,) = updates_df.agg(collect_set(_YEAR_COLUMN)).first()
        existing_df = read_partitions(
            spark, path, updates_df.schema, _YEAR_COLUMN, years
        )
        merged_df = existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )
        rewrite_partitions(
            rebalance_partitions(merged_df, [_YEAR_COLUMN]), path, [_YEAR_COLUMN]
        )
