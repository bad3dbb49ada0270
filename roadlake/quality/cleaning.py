"""Audit bronze-to-silver cleaning: dropped rows, cast failures, label repairs and bad counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    struct,
    when,
)

from roadlake.functions.columns import most_frequent, sum_or_zero
from roadlake.functions.parsing import to_int
from roadlake.functions.severity import (
    REPAIRED_LABELS,
    has_placeholder_label,
    implied_severity,
    build_aggregates,
    strip_label_accent,
)
from roadlake.operators.layers import conversions
from roadlake.operators.rows import has_values
from roadlake.schema import BRONZE_PARTITIONS, COUNT_FIELDS, PLACEHOLDER


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count the rows and deaths retained in silver or dropped, per year and state."""
    flagged = bronze.withColumns(
        {"kept": has_values(bronze.columns), "deaths": to_int("mortos")}
    )
    is_complete = col("kept")
    deaths = col("deaths")
    return flagged.groupBy(*BRONZE_PARTITIONS).agg(
        F.count("*").alias("bronze_rows"),
        count_if(is_complete).alias("silver_rows"),
        count_if(~is_complete).alias("dropped_rows"),
        count_if(is_complete & has_placeholder_label()).alias("repaired_rows"),
        sum_or_zero(when(is_complete, deaths)).alias("silver_deaths"),
        sum_or_zero(when(~is_complete, deaths)).alias("dropped_deaths"),
    )


def count_cast_failures(complete_bronze: DataFrame) -> DataFrame:
    """Count the values in complete bronze rows that cast to null, per year and column."""
    casts = dict(conversions())
    casts["horario"] = casts.pop("data_horario")
    failures = [
        when(value.isNull(), struct(lit(name).alias("column"), col(name).alias("text")))
        for name, value in casts.items()
    ]
    # Only failed casts are counted individually. A sentinel entry with a null column counts the row
    # itself; it is aggregated per year first and then exploded to every column.
    null_string = lit(None).cast("string")
    row_sentinel = struct(null_string.alias("column"), null_string.alias("text"))
    counts = (
        complete_bronze.select("ano", array(row_sentinel, *failures).alias("entries"))
        .select("ano", explode_outer("entries").alias("entry"))
        .filter(col("entry").isNotNull())
        .groupBy("ano", "entry.column", "entry.text")
        .count()
    )

    text, count = col("text"), col("count")
    target_columns = when(text.isNull(), lit(list(casts))).otherwise(array("column"))
    return (
        counts.withColumn("column_name", explode(target_columns))
        .groupBy("ano", "column_name")
        .agg(
            sum_or_zero(when(text.isNull(), count)).alias("checked_rows"),
            sum_or_zero(when(text.isNotNull(), count)).alias("lost_rows"),
            sum_or_zero(when(text == PLACEHOLDER, count)).alias("lost_na_rows"),
            sum_or_zero(when(text.contains(","), count)).alias("lost_comma_rows"),
            most_frequent(text, count).alias("top_lost_text"),
        )
    )


def audit_labels(complete_bronze: DataFrame) -> DataFrame:
    """Count complete bronze rows by their source label and the label their casualties imply."""
    label_counts = complete_bronze.groupBy(
        col("classificacao_acidente").alias("source_label"),
        implied_severity("mortos", "feridos_leves", "feridos_graves").alias(
            "rule_label"
        ),
    ).agg(*build_aggregates("accidents"))

    normalised_label = strip_label_accent("source_label")
    verdict = (
        when(col("source_label") == PLACEHOLDER, "repaired")
        .when(normalised_label == col("rule_label"), "agrees")
        .when(normalised_label.isin(*REPAIRED_LABELS), "conflicts")
        .otherwise("unknown")
    )
    return label_counts.withColumn("verdict", verdict)


def find_inconsistent_counts(silver: DataFrame) -> DataFrame:
    """Return one row per silver row and failed count check; a null operand skips the check."""
    counts = {name: col(name).cast("long") for name in COUNT_FIELDS}
    injured = counts["feridos_leves"] + counts["feridos_graves"]
    people = counts["mortos"] + injured + counts["ilesos"] + counts["ignorados"]
    min_count = least(*counts.values())
    zero = lit(0).cast("long")

    def build_check(
        name: str, reported: Column, expected: Column, failed: Column
    ) -> Column:
        details = reported.alias("stated"), expected.alias("expected")
        return when(failed, struct(lit(name).alias("check_name"), *details))

    reported_injured = counts["feridos"]
    reported_people = counts["pessoas"]
    deaths = counts["mortos"]
    failures = array(
        build_check(
            "injured_total", reported_injured, injured, reported_injured != injured
        ),
        build_check("people_total", reported_people, people, reported_people != people),
        build_check(
            "deaths_over_people", deaths, reported_people, deaths > reported_people
        ),
        build_check("negative_count", min_count, zero, min_count < zero),
    )
    return (
        silver.withColumn("failure", explode(failures))
        .filter(col("failure").isNotNull())
        .select("id", "data_inversa", "uf", "failure.*")
    )
