"""Profile string columns and map spelling variants to a canonical form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, ltrim, when

from roadlake.functions.columns import as_column, most_frequent, sum_or_zero
from roadlake.functions.parsing import empty_to_null
from roadlake.functions.text import fold_spelling
from roadlake.schema import PLACEHOLDER

SPELLING_FIELDS = (
    "tipo_acidente",
    "classificacao_acidente",
    "municipio",
    "causa_acidente",
)


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` per `column_name` and `value`, in one pass over the given columns."""
    unpivoted = df.unpivot(
        list(by), [as_column(name) for name in columns], "column_name", "value"
    )
    return unpivoted.groupBy(*by, "column_name", "value").count()


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return each column's null, placeholder, blank and distinct counts, max length and mode.

    All statistics are exact, and empty strings count as null.
    """
    # Seed every column with a zero count so that an empty table still produces a profile.
    zero_counts = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(raw.columns)).alias("column_name"), lit(0).alias("count")
    )
    counts = count_values(raw, raw.columns).unionByName(
        zero_counts, allowMissingColumns=True
    )
    value = empty_to_null("value")
    count = col("count")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, count))

    return counts.groupBy("column_name").agg(
        F.sum(count).alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(value == PLACEHOLDER).alias("na_rows"),
        count_rows_where(ltrim(value) == "").alias("blank_rows"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent(value, count).alias("top_value"),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_rows"),
    )


def build_spelling_map(
    silver: DataFrame, columns: Sequence[str] = SPELLING_FIELDS
) -> DataFrame:
    """Map each spelling to its most frequent variant, ignoring case, accents and spacing."""
    spellings = count_values(silver, columns).withColumnsRenamed(
        {"value": "spelling", "count": "accidents"}
    )
    variant_window = Window.partitionBy("column_name", "folded")
    return spellings.withColumn("folded", fold_spelling("spelling")).withColumn(
        "standard_spelling", most_frequent("spelling", "accidents").over(variant_window)
    )
