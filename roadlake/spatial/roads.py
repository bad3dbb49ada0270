"""Rank road segments by accident count and compute rolling accident history per road."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadlake.functions.dates import SECONDS_PER_DAY
from roadlake.functions.geo import ROAD_KEY
from roadlake.functions.severity import build_aggregates
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete
from roadlake.workspace import materialize


def rank_road_segments(
    accidents_df: DataFrame, length_km: int = 5, top_n: int = 10
) -> DataFrame:
    """Return each state's `top_n` non-overlapping segments, ranked by accidents, then deaths.

    A segment starts at every kilometre post that has an accident. It is kept only if no overlapping
    segment ranks higher. The windows run over a road's posts, of which there are at most 10,000.
    """
    posts = accidents_df.groupBy(*ROAD_KEY, col("post").alias("from_km")).agg(
        *build_aggregates("accidents", "deaths")
    )
    road_window = Window.partitionBy(*ROAD_KEY).orderBy("from_km")
    segment_frame = road_window.rangeBetween(0, length_km - 1)
    overlap_frame = road_window.rangeBetween(1 - length_km, length_km - 1)
    sort_key = struct(-col("accidents"), -col("deaths"), "br", "from_km")
    return (
        posts.withColumns(
            {name: F.sum(name).over(segment_frame) for name in ("accidents", "deaths")}
        )
        .withColumn("best_start", min_by("from_km", sort_key).over(overlap_frame))
        .filter(col("from_km") == col("best_start"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("uf").orderBy(sort_key))
        )
        .filter(col("place") <= top_n)
        .select("uf", "place", "br", "from_km", "accidents", "deaths")
    )


def compute_recent_road_history(
    silver_df: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return each accident with its road's last fatal accident time and rolling accident count.

    The count covers `lookback_days`, and only strictly earlier accidents are considered. History is
    computed once per road and second, in blocks of `lookback_days`. This splits busy roads by time
    to limit skew and bounds each window by the number of seconds in a block.
    """
    df = drop_incomplete(silver_df, ["br", "data_horario"]).select(
        "id", *ROAD_KEY, unix_seconds("data_horario").alias("second"), "mortos"
    )
    df = materialize(df, "road-rows")

    block_seconds = lookback_days * SECONDS_PER_DAY
    second = col("second")
    bucketed_df = df.withColumns(
        {
            "block": floor(second / block_seconds),
            "fatal_second": when(col("mortos") > 0, second),
        }
    )
    history = _history_within_blocks(bucketed_df, block_seconds).join(
        _last_fatal_before_blocks(bucketed_df), ["block", *ROAD_KEY]
    )
    last_fatal = coalesce("fatal_in_block", "fatal_before_block").alias("last_fatal")
    history = history.select(*ROAD_KEY, "second", last_fatal, "recent")
    return join_lookup(df, history, ["second", *ROAD_KEY]).select(
        "id",
        *ROAD_KEY,
        timestamp_seconds(second).alias("data_horario"),
        timestamp_seconds("last_fatal").alias("last_fatal_at"),
        (second - col("last_fatal")).alias("seconds_since_fatal"),
        col("recent").alias(f"accidents_{lookback_days}d"),
    )


def _history_within_blocks(bucketed_df: DataFrame, block_seconds: int) -> DataFrame:
    """Compute the rolling count (`recent`) and last in-block fatal time per road and second.

    Each second gets an expiry event `block_seconds` later, in the next block. The rolling count is
    the block's earlier accidents plus those from the previous block that have not yet expired.
    """
    per_second_df = bucketed_df.groupBy(*ROAD_KEY, "block", "second").agg(
        *build_aggregates("accidents"), F.max("fatal_second").alias("fatal_second")
    )
    is_expiry = col("spans_later") == 1
    events = per_second_df.withColumn("spans_later", explode(lit([0, 1]))).select(
        *ROAD_KEY,
        (col("block") + col("spans_later")).alias("block"),
        (col("second") + col("spans_later") * block_seconds).alias("second"),
        when(is_expiry, -col("accidents")).otherwise(col("accidents")).alias("change"),
        when(~is_expiry, col("fatal_second")).alias("fatal_second"),
    )

    def sum_over(value: Column, frame: Window) -> Column:
        return coalesce(F.sum(value).over(frame), lit(0))

    block_window = Window.partitionBy("block", *ROAD_KEY).orderBy("second")
    preceding_frame = block_window.rangeBetween(Window.unboundedPreceding, -1)
    full_frame = block_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change = col("change")
    initial_count = sum_over(when(change < 0, -change), full_frame)
    return events.withColumns(
        {
            "recent": initial_count + sum_over(change, preceding_frame),
            "fatal_in_block": F.max("fatal_second").over(preceding_frame),
        }
    ).filter(change > 0)


def _last_fatal_before_blocks(bucketed_df: DataFrame) -> DataFrame:
    preceding_frame = (
        Window.partitionBy(*ROAD_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.groupBy(*ROAD_KEY, "block")
        .agg(F.max("fatal_second").alias("fatal_second"))
        .select(
            *ROAD_KEY,
            "block",
            F.max("fatal_second").over(preceding_frame).alias("fatal_before_block"),
        )
    )
