"""Generic DataFrame projections, filters, counts and exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, to_json

from roadlake.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    built_once,
    isolate_codegen,
)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns without deduplicating rows."""
    return df.select(*map(as_column, names))


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of downstream filters.

    Spark inlines a column's expression into every predicate on it during filter pushdown, which
    repeats the computation. Generator output cannot be inlined, so `explode` is used as an
    optimization barrier.
    """
    if len(columns) == 1:
        ((name, expr),) = columns.items()
        return df.withColumn(name, explode(array(expr)))
    computed = df.withColumns(
        {name: isolate_codegen(expr) for name, expr in columns.items()}
    )
    packed = computed.withColumn("_costly", explode(array(struct(*columns))))
    return packed.withColumns({name: col("_costly")[name] for name in columns}).drop(
        "_costly"
    )


def has_values(names: Sequence[str], empty_is_missing: bool = False) -> Column:
    """Return whether all the named columns have a value. The result is never null.

    Unlike in `dropna`, NaN is not treated as missing. With `empty_is_missing`, empty strings are.
    Checking source strings this way allows predicate pushdown to the Parquet scan, which converting
    them to null first would prevent.
    """
    return _has_values(tuple(names), empty_is_missing)


def drop_incomplete(
    df: DataFrame, subset: Sequence[str] | None = None, empty_is_missing: bool = False
) -> DataFrame:
    """Drop rows with a missing value in any column of `subset` (default: all columns)."""
    return df.filter(
        has_values(df.columns if subset is None else subset, empty_is_missing)
    )


def filter_missing(
    df: DataFrame, col_name: str, empty_is_missing: bool = False
) -> DataFrame:
    """Return the rows with a missing value in the given column."""
    return df.filter(~has_values([col_name], empty_is_missing))


def filter_equal(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Return the rows where the column equals `value` exactly; null never matches."""
    return df.filter(as_column(col_name) == lit(value))


def count_matching(df: DataFrame, /, **predicates: Column) -> DataFrame:
    """Count the rows matching each named predicate in a single pass, returning one row."""
    return df.agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )


def distinct_values(df: DataFrame, *names: str) -> DataFrame:
    """Return the distinct combinations of values in the named columns."""
    return select_columns(df, *names).distinct()


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return `n` arbitrary rows, or the first `n` if `order_by` is given."""
    return (df.orderBy(*map(as_column, order_by)) if order_by else df).limit(n)


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the `value` column, omitting null fields."""
    record = struct(*map(as_column, df.columns))
    return df.select(to_json(record, {"ignoreNullFields": "true"}).alias("value"))


@built_once
def _has_values(names: tuple[str, ...], empty_is_missing: bool) -> Column:
    columns = [as_column(name) for name in names]
    non_empty_checks = (
        [column.cast("string") != "" for column in columns] if empty_is_missing else []
    )
    return all_of([*(column.isNotNull() for column in columns), *non_empty_checks])
