"""Small helpers for building expressions over many columns."""

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
)

ColumnOrName = Column | str
Expressions = TypeVar("Expressions")


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Memoize an expression builder by Spark application and arguments.

    Building the silver expressions takes thousands of JVM calls, which would otherwise be repeated
    for every query and streaming micro-batch.
    """
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Expressions:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so dots are literal. Return a Column unchanged."""
    if isinstance(column, str):
        return col("`" + column.replace("`", "``") + "`")
    return column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def isolate_codegen(expr: Column) -> Column:
    """Make codegen evaluate an expression in a separate method, without changing its value.

    Spark generates one method per projection, and the JVM does not JIT-compile methods over
    8,000 bytes, which makes wide conversions more than twice as slow. Repeating the expression
    triggers subexpression elimination, which evaluates it once in its own method.
    """
    return least(expr, expr)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))


def row_position_hash() -> Column:
    """Hash the Parquet file name and row index: distinct for duplicates, stable across retries."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def most_frequent(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(frequency)).alias("rarity"), value.alias("value"))
    return min_by(value, when(value.isNotNull(), sort_key))
