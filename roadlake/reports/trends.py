"""Monthly and daily accident trends per state.

The windows run over one row per state and month or day, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_date,
    month,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.severity import build_aggregates


def compute_monthly_trend(silver: DataFrame) -> DataFrame:
    """Return totals for all twelve months of each state and year, with year-over-year change."""
    observed_counts = silver.groupBy(
        "uf", "ano", month("data_inversa").alias("counted_month")
    ).agg(*build_aggregates("accidents", "deaths"))
    # Explode each row to all twelve months so that months without accidents are zero-filled.
    is_same_month = col("month") == col("counted_month")
    monthly = (
        observed_counts.withColumn("month", explode(sequence(lit(1), lit(12))))
        .groupBy("uf", "ano", "month")
        .agg(
            sum_or_zero(when(is_same_month, col("accidents"))).alias("accidents"),
            sum_or_zero(when(is_same_month, col("deaths"))).alias("deaths"),
        )
    )

    ytd_window = Window.partitionBy("uf", "ano").orderBy("month")
    prior_year_window = (
        Window.partitionBy("uf", "month").orderBy("ano").rangeBetween(-1, -1)
    )
    prior_count = coalesce(F.sum("accidents").over(prior_year_window), lit(0))
    return monthly.select(
        "uf",
        make_date("ano", "month", lit(1)).alias("month_start"),
        "accidents",
        "deaths",
        F.sum("deaths").over(ytd_window).alias("deaths_to_date"),
        prior_count.alias("accidents_year_before"),
        try_divide(100 * (col("accidents") - prior_count), prior_count).alias(
            "change_pct"
        ),
    )


def detect_daily_spikes(
    silver: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_accidents: int = 3,
) -> DataFrame:
    """Return the days when a state's accident count has a z-score above `z_threshold`.

    The baseline is the preceding `baseline_days`, where days without accidents count as 0. The
    comparison is scaled by the baseline length and squared to keep the arithmetic exact, so a count
    equal to the threshold is never flagged as a spike.
    """
    daily = silver.groupBy("uf", "data_inversa").agg(*build_aggregates("accidents"))
    baseline_window = (
        Window.partitionBy("uf")
        .orderBy(unix_date("data_inversa"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("accidents").cast("decimal(15,0)")
    daily = daily.withColumns(
        {
            "total": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )

    total = col("total")
    scaled_excess = baseline_days * count - total
    scaled_variance = baseline_days * col("squares") - total * total
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > z_threshold**2 * scaled_variance
    )
    return daily.filter((count >= min_accidents) & (total > 0) & is_spike).select(
        "uf",
        "data_inversa",
        "accidents",
        (total.cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )
