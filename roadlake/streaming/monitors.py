"""Streaming daily aggregates of accident records and feed data quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from roadlake.functions.dates import utc_day
from roadlake.functions.severity import has_placeholder_label, build_aggregates
from roadlake.operators.feed import is_upsert
from roadlake.operators.layers import has_bad_date, is_complete_record, raw_to_silver
from roadlake.streaming.sinks import start_daily_totals


def track_daily_totals(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain a table of accident and casualty totals per state and day.

    Late rows count towards their event date.
    """
    totals = (
        raw_to_silver(records)
        .groupBy("uf", "data_inversa")
        .agg(*build_aggregates("accidents", "fatal_accidents", "deaths", "injured"))
    )
    return start_daily_totals(
        totals, ["uf", "data_inversa"], path, checkpoint, available_now
    )


def track_feed_quality(
    feed: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    one_in: int = 10,
) -> StreamingQuery:
    """Maintain a table of data quality metrics for upserts, grouped by the day received.

    `alert` is set if the fraction of a day's upserts that cleaning would drop exceeds `1 / one_in`.
    """
    daily_metrics = (
        feed.filter(is_upsert())
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("upserts"),
            count_if(~is_complete_record()).alias("dropped"),
            count_if(has_bad_date()).alias("bad_dates"),
            count_if(has_placeholder_label()).alias("na_labels"),
        )
        .withColumn("alert", col("dropped") * one_in > col("upserts"))
    )
    return start_daily_totals(
        daily_metrics, ["received_day"], path, checkpoint, available_now
    )
