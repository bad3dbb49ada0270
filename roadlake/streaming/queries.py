"""Run the streaming jobs over a data directory's tables until all available input is processed.

Each query reads its input as a file stream, writes to a scratch table and returns that table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlake import dataset
from roadlake.schema import FEED_SCHEMA
from roadlake.sources.tables import read_table
from roadlake.streaming import bursts, messages, monitors, records
from roadlake.streaming.sinks import MESSAGE_PARTITION, read_totals
from roadlake.workspace import create_scratch_folder


def stream_daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident and casualty totals per state and day."""
    raw_df = dataset.read_table_stream(spark, data_dir, "accidents_raw")
    return read_totals(spark, _run_to_completion(monitors.track_daily_totals, raw_df))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed quality metrics, flagging days where over 10% of upserts would be dropped."""
    feed = dataset.read_table_stream(spark, data_dir, "accident_updates")
    return read_totals(spark, _run_to_completion(monitors.track_feed_quality, feed))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated feed messages."""
    feed = dataset.read_table_stream(spark, data_dir, "accident_updates")
    path = _run_to_completion(messages.store_messages_once, feed)
    return read_table(spark, path, FEED_SCHEMA).drop(MESSAGE_PARTITION)


def stream_death_toll_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for upserts that report more deaths than the silver table."""
    feed = dataset.read_table_stream(spark, data_dir, "accident_updates")
    path = _run_to_completion(
        messages.raise_death_toll_alerts, feed, dataset.silver(spark, data_dir)
    )
    return read_table(spark, path, messages.ALERT_SCHEMA).drop(MESSAGE_PARTITION)


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current silver record for each accident in the feed."""
    feed = dataset.read_table_stream(spark, data_dir, "accident_updates")
    return records.read_current_records(
        spark, _run_to_completion(records.track_current_records, feed)
    )


def stream_road_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of accidents on the same 10 km road section with gaps of at most one hour."""
    raw_df = dataset.read_table_stream(spark, data_dir, "accidents_raw")
    return bursts.read_bursts(spark, _run_to_completion(bursts.track_bursts, raw_df))


def _run_to_completion(
    job: Callable[..., StreamingQuery], stream_df: DataFrame, *static_dfs: DataFrame
) -> str:
    """Run a streaming job on all available input and return the path of its output table."""
    path = create_scratch_folder(stream_df.sparkSession, "table")
    job(
        stream_df,
        *static_dfs,
        path,
        create_scratch_folder(stream_df.sparkSession, "checkpoint")
    ).awaitTermination()
    return path
