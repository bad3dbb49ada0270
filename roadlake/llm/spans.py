"""Helpers for half-open text spans [`start`, `end`), computed by one job and applied by another."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from roadlake.functions.columns import as_column
from roadlake.llm.arrays import unique_column_name

ROW_KEY = ["id_hash", "text_hash"]
SPANS_TYPE = "array<struct<start: long, end: long>>"


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Return a composite join key that identifies a text even if its id is null or duplicated.

    The hash is injective for 64-bit ids, so rows with different integer ids never collide.
    """
    columns = [as_column(id_column), as_column(text_column)]
    return [xxhash64(column).alias(name) for column, name in zip(columns, ROW_KEY)]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each row key."""
    window = Window.partitionBy(ROW_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    sorted_spans = sort_array(collect_list("span")).cast(SPANS_TYPE)
    return merged.groupBy(ROW_KEY).agg(sorted_spans.alias("spans"))


def join_results(
    df: DataFrame,
    join_key: list[Column],
    results: DataFrame,
    defaults: Mapping[str, Column],
    before: Mapping[str, Column],
) -> DataFrame:
    """Left join the stored `results` on `join_key`, adding the columns named in `defaults`.

    Unmatched rows get the default values. Columns in `before` are computed before the join, so text
    needed only for them is not shuffled. Existing columns with these names are replaced.
    """
    key_column = unique_column_name(df, "key")
    result_column = unique_column_name(df, "found")
    join_conditions = [
        col(key_column)[field] == col(result_column)[field] for field in ROW_KEY
    ]
    outputs = {
        field: coalesce(col(result_column)[field], value)
        for field, value in defaults.items()
    }
    return (
        df.withColumns({key_column: struct(*join_key), **before})
        .join(results.select(struct("*").alias(result_column)), join_conditions, "left")
        .withColumns(outputs)
        .drop(key_column, result_column)
    )


def total_span_length(spans_column: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans_column, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
