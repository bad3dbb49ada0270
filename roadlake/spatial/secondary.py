"""Detect secondary accidents: those that occur shortly after another at the same road location.

A self-join of reports with their predecessors would be quadratic at busy locations. Instead, each
report is replicated to nearby kilometre posts, and a sweep line over time tracks the number of
active ids and the latest one per post. Each sweep processes at most one row per second within one
time block, so its size is bounded regardless of the number of accidents at a location.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadlake.functions.dates import SECONDS_PER_HOUR
from roadlake.functions.geo import ROAD_KEY
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete
from roadlake.workspace import materialize

_LOOKBACKS_PER_BLOCK = 3
_SWEEP_KEYS = ("block", "post", *ROAD_KEY)


def find_secondary_accidents(
    accidents_df: DataFrame,
    max_post_distance: int = 1,
    lookback_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return reports that have a predecessor: a nearby, strictly earlier report with another id.

    `earlier_accidents` counts the distinct predecessor ids. `primary_id` is the latest predecessor
    (smallest id on ties) and `gap_seconds` is the time elapsed since it.
    """
    reports = materialize(
        _assign_time_blocks(accidents_df, lookback_seconds), "reports"
    )
    intervals = materialize(
        _build_sweep_intervals(reports, max_post_distance, lookback_seconds),
        "sightings",
    )
    joined_df = join_lookup(
        intervals.filter("is_own"), _run_sweep_line(intervals), [*_SWEEP_KEYS, "second"]
    )

    latest = col("latest")
    runner_up = col("runner_up")
    primary = when(latest["id"] != col("id"), latest).otherwise(runner_up)
    predecessor_count = col("ids_in_view") - col("sees_itself").cast("int")
    return joined_df.filter(predecessor_count > 0).select(
        "id",
        *ROAD_KEY,
        "post",
        timestamp_seconds("second").alias("data_horario"),
        predecessor_count.alias("earlier_accidents"),
        primary["id"].alias("primary_id"),
        (col("second") - primary["second"]).alias("gap_seconds"),
    )


def _assign_time_blocks(accidents_df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Assign each report to its time block, and also to the next if it is still active there."""
    block_seconds = lookback_seconds * _LOOKBACKS_PER_BLOCK
    start_block = floor(col("second") / block_seconds)
    end_block = floor((col("second") + lookback_seconds) / block_seconds)
    return (
        drop_incomplete(accidents_df, ["id", "data_horario"])
        .select("id", *ROAD_KEY, "post", unix_seconds("data_horario").alias("second"))
        .withColumn("block", explode(sequence(start_block, end_block)))
        .withColumn("is_own", col("block") == start_block)
    )


def _find_candidate_sweeps(reports: DataFrame, max_post_distance: int) -> DataFrame:
    """Keep sweeps with at least two distinct ids and a report preceding a non-replicated one.

    This prunes most sweeps.
    """
    posts = reports.groupBy(*_SWEEP_KEYS).agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("second").alias("first_seen"),
        F.max(when(col("is_own"), col("second"))).alias("last_own"),
    )
    road_window = Window.partitionBy("block", *ROAD_KEY).orderBy("post")
    nearby_frame = road_window.rangeBetween(-max_post_distance, max_post_distance)
    has_multiple_ids = F.min("min_id").over(nearby_frame) < F.max("max_id").over(
        nearby_frame
    )
    has_earlier_report = F.min("first_seen").over(nearby_frame) < col("last_own")
    return posts.withColumn("promising", has_multiple_ids & has_earlier_report).filter(
        "promising"
    )


def _build_sweep_intervals(
    reports: DataFrame, max_post_distance: int, lookback_seconds: int
) -> DataFrame:
    """Build an active interval, ending at `leaves`, per id and second in each sweep within range.

    An interval ends early when the same id is reported again, so no id is counted twice.
    """
    post, second = col("post"), col("second")
    sweep_posts = _find_candidate_sweeps(reports, max_post_distance).select(
        *ROAD_KEY,
        "block",
        post.alias("sweep_post"),
        explode(sequence(post - max_post_distance, post + max_post_distance)).alias(
            "post"
        ),
    )
    sweep_reports = (
        join_lookup(reports, sweep_posts, _SWEEP_KEYS)
        .withColumn("is_own", col("is_own") & (post == col("sweep_post")))
        .withColumn("post", col("sweep_post"))
        .groupBy(*_SWEEP_KEYS, "id", "second")
        .agg(F.max("is_own").alias("is_own"))
    )
    id_window = Window.partitionBy(*_SWEEP_KEYS, "id").orderBy("second")
    is_already_active = second - lag("second").over(id_window) <= lookback_seconds
    return sweep_reports.withColumns(
        {
            "leaves": least(second + lookback_seconds, lead("second").over(id_window)),
            "sees_itself": coalesce(is_already_active, lit(False)),
        }
    )


def _run_sweep_line(intervals: DataFrame) -> DataFrame:
    """Return each sweep's state just before every second at which an interval starts.

    The state consists of the active id count (`ids_in_view`), the `latest` report and the latest
    report with any other id (`runner_up`), the fallback when a report's own id is the latest.
    """
    sweep_window = Window.partitionBy(*_SWEEP_KEYS).orderBy("second")
    preceding_frame = sweep_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_report_struct(id_col: str) -> Column:
        return when(col(id_col).isNotNull(), struct("second", col(id_col).alias("id")))

    sweep_state = _aggregate_by_second(intervals).withColumns(
        {
            "ids_in_view": F.sum("change").over(preceding_frame),
            "latest": last(build_report_struct("smallest_id"), ignorenulls=True).over(
                preceding_frame
            ),
        }
    )
    previous_latest = when(col("latest.id") != col("smallest_id"), col("latest"))
    new_runner_up = coalesce(build_report_struct("next_id"), previous_latest)
    runner_up = last(new_runner_up, ignorenulls=True).over(preceding_frame)
    return drop_incomplete(sweep_state, ["smallest_id"]).select(
        *_SWEEP_KEYS, "second", "ids_in_view", "latest", runner_up.alias("runner_up")
    )


def _aggregate_by_second(intervals: DataFrame) -> DataFrame:
    """Compute the net `change` in active ids and two smallest reported ids per sweep and second."""
    start_events = intervals.select(*_SWEEP_KEYS, "second", lit(1).alias("change"))
    end_events = intervals.select(*_SWEEP_KEYS, "leaves", lit(-1))
    # Spark pushes the rank limit below the shuffle, so each task keeps only its two smallest ids
    # per sweep and second.
    rank_window = Window.partitionBy(*_SWEEP_KEYS, "second").orderBy("id")
    ranked_df = intervals.select(
        *_SWEEP_KEYS, "second", "id", row_number().over(rank_window).alias("rank")
    )
    return (
        start_events.union(end_events)
        .unionByName(ranked_df.filter(col("rank") <= 2), allowMissingColumns=True)
        .groupBy(*_SWEEP_KEYS, "second")
        .agg(
            F.sum("change").alias("change"),
            F.min("id").alias("smallest_id"),
            F.min(when(col("rank") == 2, col("id"))).alias("next_id"),
        )
    )
