"""Maintain a table of monthly totals per state, refreshed incrementally from the update feed.

Each row holds the originally published metrics (`*_before`) and the current ones (`*_after`). A
ledger under the table directory records each updated accident's current contribution. A refresh
adds the ledger's net delta to the original metrics, so no message is double-counted or missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.dates import month_start
from roadlake.functions.severity import build_aggregates
from roadlake.operators.feed import (
    deciding_messages,
    get_latest_versions,
    filter_newer_messages,
    to_change_records,
)
from roadlake.operators.joins import join_lookup
from roadlake.sources.tables import (
    append_table,
    recover_pending_rewrites,
    has_data,
    read_table,
    rewrite_partitions,
    write_table,
)
from roadlake.workspace import materialized

# The silver columns that the totals depend on.
TOTALS_INPUT_COLUMNS = ("id", "uf", "data_inversa", "mortos")

_KEYS = ("uf", "month_start")
_PARTITIONS = ("ano",)
_LEDGER_DIR = "_feed/ledger"


def store_monthly_totals(silver: DataFrame, path: str) -> None:
    """Overwrite the table with baseline totals from `silver`, with no rows restated."""
    totals = _aggregate_monthly(silver).withColumns(
        {"accidents_before": col("accidents"), "deaths_before": col("deaths")}
    )
    write_table(_to_stored_schema(totals), path, _PARTITIONS)


def refresh_monthly_totals(silver: DataFrame, feed: DataFrame, path: str) -> None:
    """Update the stored totals as if all messages so far had been merged into `silver`.

    Only the affected accidents are re-aggregated: each is subtracted from its old state and month
    and added to the new one. Feed batches can be split, reordered or replayed safely.
    """
    spark = silver.sparkSession
    recover_pending_rewrites(spark, path, _PARTITIONS)
    target = read_table(spark, path)

    ledger = _update_ledger(feed, f"{path}/{_LEDGER_DIR}")
    baseline = target.select(*_KEYS, "accidents_before", "deaths_before").withColumns(
        {"accidents": col("accidents_before"), "deaths": col("deaths_before")}
    )
    additions = _aggregate_monthly(
        get_latest_versions(ledger).filter(col("data_inversa").isNotNull())
    )
    retractions = _aggregate_monthly(
        join_lookup(silver, ledger.select("id"), ["id"], "left_semi")
    ).withColumns({"accidents": -col("accidents"), "deaths": -col("deaths")})
    metric_columns = ("accidents_before", "deaths_before", "accidents", "deaths")
    totals = (
        baseline.unionByName(
            additions.unionByName(retractions), allowMissingColumns=True
        )
        .groupBy(*_KEYS)
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
        .filter((col("accidents_before") > 0) | (col("accidents") > 0))
    )
    years = [row.ano for row in target.select("ano").distinct().collect()]
    rewrite_partitions(_to_stored_schema(totals), path, _PARTITIONS, scope=years)


def _update_ledger(feed: DataFrame, path: str) -> DataFrame:
    """Append new updates and return the full ledger. Tombstones have only `id` and `update_id`."""
    spark = feed.sparkSession
    new_messages = deciding_messages(feed)
    if has_data(spark, path):
        new_messages = filter_newer_messages(new_messages, read_table(spark, path))
    with materialized(new_messages, "messages") as messages:
        entries = to_change_records(messages).select(*TOTALS_INPUT_COLUMNS, "update_id")
        append_table(entries, path)
    return read_table(spark, path, entries.schema)


def _aggregate_monthly(silver: DataFrame) -> DataFrame:
    month = month_start("data_inversa").alias("month_start")
    return silver.groupBy("uf", month).agg(*build_aggregates("accidents", "deaths"))


def _to_stored_schema(totals: DataFrame) -> DataFrame:
    is_restated = (col("accidents") != col("accidents_before")) | (
        col("deaths") != col("deaths_before")
    )
    return totals.select(
        *_KEYS,
        "accidents_before",
        col("accidents").alias("accidents_after"),
        "deaths_before",
        col("deaths").alias("deaths_after"),
        is_restated.alias("restated"),
        year("month_start").alias("ano"),
    )
