"""Forecast a year of monthly accident counts per state from the preceding years.

Each forecast is the state's annual level times the month's seasonal share. Growth and seasonality
are estimated nationally because monthly counts for a single state are too noisy. Level, growth and
seasonality are all medians across years, which makes them robust to an outlier year.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    make_date,
    month,
    sequence,
    sort_array,
    when,
)

from roadlake.functions.columns import sum_or_zero
from roadlake.workspace import materialize


def forecast_months(silver: DataFrame, year: int, history_years: int = 4) -> DataFrame:
    """Return 12 months of `forecast` and `actual` counts for each state in the history window."""
    counts = (
        silver.filter(col("ano").between(year - history_years, year))
        .groupBy("uf", "ano", month("data_inversa").alias("month"))
        .count()
    )
    counts = materialize(counts, "monthly-counts")
    history = counts.filter(col("ano") < year)
    years, growth, monthly_shares = _national_pattern(history)

    def project_total(base_year: int):
        accidents = sum_or_zero(when(col("ano") == base_year, col("count")))
        return accidents * growth ** (year - base_year)

    projections = sort_array(array(*map(project_total, years)).cast("array<double>"))
    level = (
        get(projections, (len(years) - 1) // 2) + get(projections, len(years) // 2)
    ) / 2
    state_months = (
        history.groupBy("uf")
        .agg(level.alias("level"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    return state_months.join(
        counts.filter(col("ano") == year), ["uf", "month"], "left"
    ).select(
        "uf",
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        coalesce("count", lit(0)).alias("actual"),
        (col("level") * element_at(lit(monthly_shares), col("month"))).alias(
            "forecast"
        ),
    )


def _national_pattern(history: DataFrame) -> tuple[list[int], float, list[float]]:
    """Return the years with data, the annual growth factor and each month's seasonal share."""
    national = (
        history.groupBy("ano", "month").agg(F.sum("count").alias("accidents")).collect()
    )
    years = sorted({row.ano for row in national})
    if not years:
        return [], 1.0, [1 / 12] * 12
    accidents = np.zeros((len(years), 12))
    for row in national:
        accidents[years.index(row.ano), row.month - 1] = row.accidents

    totals = accidents.sum(axis=1)
    growth_factors = (totals[1:] / totals[:-1]) ** (1 / np.diff(years))
    growth = float(np.median(growth_factors)) if len(growth_factors) else 1.0
    # Add-one smoothing keeps every monthly share positive when the history is sparse.
    monthly_shares = np.median((accidents + 1) / (totals[:, None] + 12), axis=0)
    return years, growth, (monthly_shares / monthly_shares.sum()).tolist()
