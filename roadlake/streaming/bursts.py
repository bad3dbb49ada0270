"""Track bursts of accidents per road section, handling arbitrarily late records.

Spark's session windows need a watermark to evict state, and would store all ids of a burst in one
row. State is kept in two tables instead, both partitioned by month and then by batch:

- `reports`: reports aggregated by id, section and time slot;
- `runs`: every run (session) of reports, including single-id runs, stored under each month in which
  it could be extended.

The slot length equals the maximum gap within a run, so each slot belongs to only one run. A batch
reads the runs for its months and sections, and appends only those it creates or extends. Runs never
shrink, so readers treat a run as superseded when a later one contains it. Files are never
rewritten, except when the batch that wrote them is replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    countDistinct,
    explode,
    lit,
    month,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlake.functions.dates import SECONDS_PER_HOUR, period_index, utc_day
from roadlake.functions.geo import ROAD_KEY
from roadlake.operators.joins import join_lookup
from roadlake.operators.layers import to_complete_bronze, to_road_silver
from roadlake.operators.rows import drop_incomplete
from roadlake.sources import tables
from roadlake.streaming.sinks import start
from roadlake.workspace import scratch_tables

SECTION_KM = 10
MAX_GAP_SECONDS = SECONDS_PER_HOUR

_SECTION_KEYS = (*ROAD_KEY, "section_km")
_PARTITIONS = ("month", "batch")
_RUN_COLUMNS = (
    "uf string, br int, section_km int, first_at timestamp, last_at timestamp, "
    "accidents bigint, reports bigint, month int, batch bigint"
)


def track_bursts(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the state tables under `path`. They must only be used with this `checkpoint`."""
    accidents_df = drop_incomplete(
        to_road_silver(to_complete_bronze(records)), ["id", "data_horario"]
    )
    section_km = col("post") - col("post") % SECTION_KM
    reports = accidents_df.select(
        *ROAD_KEY, section_km.alias("section_km"), "id", "data_horario"
    )
    writer = reports.writeStream.foreachBatch(
        lambda batch_df, batch_id: _process_batch(batch_df, batch_id, path)
    )
    return start(writer, checkpoint, available_now)


def read_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Return runs with at least two distinct accidents, including those that may still grow."""
    runs = tables.read_table(spark, f"{path}/runs", StructType.fromDDL(_RUN_COLUMNS))
    bursts = runs.filter(
        (col("accidents") >= 2) & (col("month") == _month_index("first_at"))
    )
    aggregates = (
        F.max(name).alias(name) for name in ("last_at", "accidents", "reports")
    )
    latest_df = (
        bursts.groupBy(*_SECTION_KEYS, "first_at")
        .agg(*aggregates)
        .withColumn("reached", _max_previous_end())
    )
    is_current = col("reached").isNull() | (col("reached") < col("first_at"))
    return latest_df.filter(is_current).drop("reached")


def _process_batch(batch_df: DataFrame, batch_id: int, path: str) -> None:
    spark = batch_df.sparkSession
    run_schema = StructType.fromDDL(_RUN_COLUMNS)

    def write_state(df: DataFrame, table: str) -> None:
        df = tables.rebalance_partitions(df, ["month"]).withColumn(
            "batch", lit(batch_id)
        )
        write = tables.replace_partitions if batch_id else tables.write_table
        write(
            df.sortWithinPartitions(*_PARTITIONS, "first_at"),
            f"{path}/{table}",
            _PARTITIONS,
        )

    def read_state(table: str, schema: StructType, months_df: DataFrame) -> DataFrame:
        (months,) = months_df.agg(collect_set("month")).first()
        return tables.read_partitions(spark, f"{path}/{table}", schema, "month", months)

    with scratch_tables() as store:
        new_reports = store(_prepare_reports(batch_df), "reports")
        write_state(new_reports, "reports")
        previous_runs = read_state("runs", run_schema, new_reports).filter(
            col("batch") < batch_id
        )
        sections = new_reports.select(*_SECTION_KEYS, "month").distinct()
        candidate_runs = join_lookup(
            previous_runs, sections, [*_SECTION_KEYS, "month"], "left_semi"
        )

        merged_df = store(_merge_intervals(candidate_runs, new_reports), "runs")
        changed_df = merged_df.filter("changed")
        recounted_df = _recompute_run_counts(
            changed_df,
            read_state("reports", new_reports.schema, _explode_by_month(changed_df)),
        )
        unchanged_df = merged_df.filter(~col("changed")).drop("changed")
        write_state(_explode_by_month(unchanged_df.unionByName(recounted_df)), "runs")


def _prepare_reports(batch_df: DataFrame) -> DataFrame:
    reports = batch_df.groupBy(
        *_SECTION_KEYS, _slot("data_horario").alias("slot"), "id"
    ).agg(
        F.min("data_horario").alias("first_at"),
        F.max("data_horario").alias("last_at"),
        count("*").alias("reports"),
    )
    return reports.withColumn("month", _month_index("first_at"))


def _merge_intervals(runs: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Merge existing runs with new slots and return the runs that contain a new slot.

    Runs merged from multiple intervals are flagged as `changed` and must be recounted. A section
    has at most one run and one new slot per hour, which bounds the window size.
    """
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    runs = runs.groupBy(*_SECTION_KEYS, _slot("first_at").alias("slot")).agg(
        *time_bounds
    )
    slots = new_reports.groupBy(*_SECTION_KEYS, "slot").agg(
        *time_bounds, count("id").alias("accidents"), F.sum("reports").alias("reports")
    )
    gap = unix_seconds("first_at") - unix_seconds(_max_previous_end())
    return (
        runs.unionByName(slots, allowMissingColumns=True)
        .withColumn(
            "opening", when(gap.isNull() | (gap > MAX_GAP_SECONDS), col("first_at"))
        )
        .withColumn("first_at", F.max("opening").over(_section_window()))
        .groupBy(*_SECTION_KEYS, "first_at")
        .agg(
            *(F.max(name).alias(name) for name in ("last_at", "accidents", "reports")),
            (count("*") > 1).alias("changed"),
        )
        .filter(col("reports").isNotNull())
    )


def _recompute_run_counts(runs: DataFrame, reports: DataFrame) -> DataFrame:
    run_keys = (*_SECTION_KEYS, "first_at", "last_at")
    slot_range = sequence(_slot("first_at"), _slot("last_at"))
    slots = runs.select(*run_keys, explode(slot_range).alias("slot"))
    return (
        join_lookup(
            reports.drop("first_at", "last_at"), slots, ["slot", *_SECTION_KEYS]
        )
        .groupBy(*run_keys)
        .agg(countDistinct("id").alias("accidents"), F.sum("reports").alias("reports"))
    )


def _slot(timestamp_col: str) -> Column:
    return period_index(timestamp_col, MAX_GAP_SECONDS)


def _section_window() -> WindowSpec:
    return Window.partitionBy(*_SECTION_KEYS).orderBy("first_at")


def _max_previous_end() -> Column:
    """Return the latest end time among the preceding intervals in the section."""
    return F.max("last_at").over(
        _section_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _explode_by_month(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per `month` in which a report could belong to it."""
    months = sequence(
        _month_index("first_at", -MAX_GAP_SECONDS),
        _month_index("last_at", MAX_GAP_SECONDS),
    )
    return runs.withColumn("month", explode(months))


def _month_index(timestamp_col: str, offset_seconds: int = 0) -> Column:
    day = utc_day(timestamp_seconds(unix_seconds(timestamp_col) + offset_seconds))
    return year(day) * 12 + month(day) - 1
