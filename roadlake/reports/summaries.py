"""Totals and cross-tabulations of silver rows.

Each summary first aggregates to its finest grain, so subtotals and shares are cheap to compute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.dates import is_daytime, utc_hour
from roadlake.functions.severity import (
    FATAL,
    INJURED,
    REPAIRED_LABELS,
    UNINJURED,
    percentage,
    build_aggregates,
    strip_label_accent,
)
from roadlake.operators.quantiles import Quantile, exact_quantiles
from roadlake.operators.rows import drop_incomplete
from roadlake.workspace import materialize

FACTORS = ("tipo_acidente", "causa_acidente", "condicao_tempo", "daylight")


def roll_up_by_year_and_state(silver: DataFrame) -> DataFrame:
    """Sum accidents and casualties by year and state, by year, by state and in total (`grain`)."""
    measures = ("accidents", "fatal_accidents", "people", "deaths", "injured")
    base_counts = silver.groupBy("ano", "uf").agg(*build_aggregates(*measures))
    sums = [sum_or_zero(name).alias(name) for name in measures]

    grain = get(lit(["year_state", "year", "state"]), grouping_id().cast("int"))
    subtotals = base_counts.groupingSets(
        [["ano", "uf"], ["ano"], ["uf"]], "ano", "uf"
    ).agg(grain.alias("grain"), *sums)
    # A grouping set would give no total row for an empty table.
    total = base_counts.agg(lit("total").alias("grain"), *sums)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "grain",
        "ano",
        "uf",
        *measures,
        percentage("deaths", "people").alias("fatality_pct"),
    )


def count_severity_by_type(silver: DataFrame) -> DataFrame:
    """Count rows by severity per year and accident type, merging source and repaired labels."""
    label = col("label")
    return (
        silver.withColumn("label", strip_label_accent("classificacao_acidente"))
        .groupBy("ano", "tipo_acidente")
        .agg(
            *build_aggregates("accidents"),
            count_if(label == FATAL).alias("fatal"),
            count_if(label == INJURED).alias("injured"),
            count_if(label == UNINJURED).alias("unharmed"),
            count_if(~label.isin(*REPAIRED_LABELS)).alias("unrecognised"),
            avg("percentual_fatalidades").alias("mean_fatality_pct"),
        )
    )


def summarise_by_weekday_and_hour(silver: DataFrame) -> DataFrame:
    """Count accidents and deaths by state, weekday (1 is Monday) and hour.

    `state_share` is each group's fraction of its state's accidents.
    """
    hourly = (
        drop_incomplete(silver, ["data_horario"])
        .groupBy(
            "uf",
            (weekday("data_inversa") + 1).alias("weekday_no"),
            utc_hour("data_horario").alias("hour_no"),
        )
        .agg(*build_aggregates("accidents", "fatal_accidents", "deaths"))
    )
    state_accidents = F.sum("accidents").over(Window.partitionBy("uf"))
    return hourly.withColumn("state_share", col("accidents") / state_accidents)


def compute_fatality_quantiles(silver: DataFrame) -> DataFrame:
    """Compute exact quantiles of the positive fatality percentages for each accident type."""
    pct_col = "percentual_fatalidades"
    fatal_accidents = silver.filter(col(pct_col) > 0).select("tipo_acidente", pct_col)
    return exact_quantiles(
        materialize(fatal_accidents, "fatal-shares"),
        ["tipo_acidente"],
        [
            Quantile(f"p{percent}", pct_col, percent / 100)
            for percent in (25, 50, 75, 90)
        ],
        [
            *build_aggregates("accidents"),
            count_if(col(pct_col) >= 100).alias("no_survivors"),
        ],
    )


def find_frequent_factor_combinations(
    silver: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the frequent combinations of `FACTORS` with their fatal accident rate.

    The minimum support is `1 / support_denominator`. Factors that are not part of a combination are
    null. `lift` is the combination's fatal accident rate divided by the overall rate.
    """
    base_counts = (
        drop_incomplete(silver, ["mortos", "data_horario"])
        .withColumn(
            "daylight", when(is_daytime("data_horario"), "day").otherwise("night")
        )
        .groupBy(*FACTORS)
        .agg(*build_aggregates("accidents", "fatal_accidents"))
    )
    sums = [F.sum(name).alias(name) for name in ("accidents", "fatal_accidents")]
    overall = base_counts.agg(struct(*sums)).scalar()

    factor_count = len(FACTORS) - bit_count(grouping_id())
    fatal_rate = col("fatal_accidents") / col("accidents")
    overall_rate = overall["fatal_accidents"] / overall["accidents"]
    return (
        base_counts.cube(*FACTORS)
        .agg(factor_count.alias("factor_count"), *sums)
        .filter(
            (col("factor_count") > 0)
            & (col("accidents") * support_denominator >= overall["accidents"])
        )
        .withColumns(
            {"fatal_rate": fatal_rate, "lift": try_divide(fatal_rate, overall_rate)}
        )
    )
