"""Detect changes in the source data: categorical drift and reporting gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from roadlake.functions.columns import most_frequent, sum_or_zero
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete
from roadlake.quality.profile import count_values
from roadlake.schema import PLACEHOLDER_DATE
from roadlake.workspace import materialize

CATEGORY_FIELDS = (
    "uf",
    "tipo_acidente",
    "classificacao_acidente",
    "causa_acidente",
    "condicao_tempo",
)


def compute_yearly_drift(
    silver: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Measure the year-over-year drift in each column's value distribution.

    `shift` is the total variation distance: the fraction of rows that would need a different value
    for the two distributions to match. Also returns the counts of new and removed values, and the
    value whose share changed most (ties go to the smallest value).
    """
    # Emit each count twice: for its own year, and as the baseline for the next year.
    is_prior_year = col("years_later") == 1
    counts = (
        count_values(silver, columns, by=["ano"])
        .withColumn("years_later", explode(lit([0, 1])))
        .groupBy("column_name", (col("ano") + col("years_later")).alias("ano"), "value")
        .agg(
            sum_or_zero(when(~is_prior_year, col("count"))).alias("now"),
            sum_or_zero(when(is_prior_year, col("count"))).alias("before"),
        )
    )
    counts = materialize(counts, "value-counts")
    group_keys = ["column_name", "ano"]
    totals = (
        counts.groupBy(*group_keys)
        .agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
        .filter((col("all_now") > 0) & (col("all_before") > 0))
    )

    share_delta = col("now") / col("all_now") - col("before") / col("all_before")
    sort_key = struct(-F.abs(share_delta), "value")
    return (
        join_lookup(counts, totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            (F.sum(F.abs(share_delta)) / 2).alias("shift"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("gone_values"),
            min_by("value", sort_key).alias("top_value"),
            min_by(share_delta, sort_key).alias("top_change"),
        )
    )


def find_longest_gaps(
    bronze: DataFrame, expected_rows_threshold: float = 15
) -> DataFrame:
    """Return the longest run of days without records per state and year (earliest on ties).

    Every state is expected to report over the table's full date range, excluding the placeholder
    date. Gaps are split at year boundaries. `expected_rows` is the gap length times the state's
    daily mean. At 15 or more, the probability of such a gap occurring by chance is below one in a
    million, so a delivery is probably missing.
    """
    valid_rows = drop_incomplete(bronze, ["uf"]).filter(
        col("data_inversa") != PLACEHOLDER_DATE
    )
    daily_counts = materialize(
        valid_rows.groupBy("uf", col("data_inversa").alias("day")).count(), "days"
    )
    bounds = daily_counts.agg(unix_date(F.min("day")), unix_date(F.max("day"))).first()
    min_date, max_date = (date_from_unix_date(lit(bound)) for bound in bounds)

    state_window = Window.partitionBy("uf")
    prev_day, next_day = (
        fn("day").over(state_window.orderBy("day")) for fn in (lag, lead)
    )
    leading_gap = when(prev_day.isNull(), _interval(min_date, date_sub("day", 1)))
    following_gap = _interval(
        date_add("day", 1), coalesce(date_sub(next_day, 1), max_date)
    )
    daily_mean = F.sum("count").over(state_window) / (date_diff(max_date, min_date) + 1)

    gap_start = greatest("start", make_date("ano", lit(1), lit(1)))
    gap_end = least("end", make_date("ano", lit(12), lit(31)))
    gap_days = date_diff(gap_end, gap_start) + 1
    return (
        daily_counts.withColumns(
            {"silences": array(leading_gap, following_gap), "daily_mean": daily_mean}
        )
        .select("uf", "daily_mean", inline("silences"))
        .filter(col("start") <= col("end"))
        .withColumn("ano", explode(sequence(year("start"), year("end"))))
        .groupBy("uf", "ano")
        .agg(
            most_frequent(gap_start, gap_days).alias("silent_from"),
            F.max(gap_days).alias("silent_days"),
            F.max(gap_days * col("daily_mean")).alias("expected_rows"),
        )
        .withColumn("suspicious", col("expected_rows") >= expected_rows_threshold)
    )


def _interval(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
