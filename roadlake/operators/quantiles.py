"""Exact quantiles per group, including groups that are too large for a single task.

Spark's exact `percentile` keeps every distinct value of a group in one task's memory. However,
clamping values to a bracket around a quantile does not change that quantile. For large groups, a
quantile sketch is used to narrow a bracket until it contains few values, and `percentile` then runs
on the clamped values.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from roadlake.operators.joins import join_lookup
from roadlake.workspace import materialize, scratch_tables

MAX_VALUES_PER_GROUP = 200_000

# Each pass splits a bracket into `_SKETCH_BUCKETS` equal-frequency buckets, with a boundary error
# of at most 1/20 of a bucket, and keeps the bucket containing the quantile and its two neighbours.
_SKETCH_BUCKETS = 500
_SKETCH_ACCURACY = 20 * _SKETCH_BUCKETS
_REDUCTION_FACTOR = _SKETCH_BUCKETS / 3.2
_MIN_VALUES_PER_GROUP = 4 * _SKETCH_BUCKETS


class Quantile(NamedTuple):
    """The quantile at `probability` of the double-typed `column`, output as column `name`."""

    name: str
    column: str
    probability: float

    @property
    def low(self) -> str:
        return f"_{self.name}_low"

    @property
    def high(self) -> str:
        return f"_{self.name}_high"


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    aggregates: Sequence[Column] = (),
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with its keys, any additional `aggregates`, and the quantiles.

    For n sorted values, a quantile is the linearly interpolated value at 0-based position
    p * (n - 1). Nulls are ignored. `rows` is read more than once, so pass a materialized DataFrame.
    """
    if max_values < _MIN_VALUES_PER_GROUP:
        raise ValueError(f"max_values must be at least {_MIN_VALUES_PER_GROUP}")

    large_groups = rows.groupBy(*keys).count().filter(col("count") > max_values)
    (max_bracket_size,) = large_groups.agg(F.max("count")).first()
    value_exprs = {quantile: col(quantile.column) for quantile in quantiles}
    if max_bracket_size:
        brackets = large_groups.select(
            *keys,
            *(lit(-math.inf).alias(quantile.low) for quantile in quantiles),
            *(lit(math.inf).alias(quantile.high) for quantile in quantiles),
        )
        with scratch_tables() as store:
            while max_bracket_size > max_values:
                brackets = _narrow_brackets(
                    rows, keys, quantiles, store(brackets, "brackets")
                )
                max_bracket_size /= _REDUCTION_FACTOR
            brackets = materialize(brackets, "brackets")
        rows = join_lookup(rows, brackets, keys, "left")
        value_exprs = {quantile: _clamp_to_bracket(quantile) for quantile in quantiles}

    percentile_exprs = [
        percentile(value, q.probability).alias(q.name)
        for q, value in value_exprs.items()
    ]
    return rows.groupBy(*keys).agg(*aggregates, *percentile_exprs)


def _clamp_to_bracket(quantile: Quantile) -> Column:
    """Clamp non-null values to the quantile's bracket.

    Small groups have null bounds, which `greatest` and `least` ignore.
    """
    value = col(quantile.column)
    return when(value.isNotNull(), least(greatest(value, quantile.low), quantile.high))


def _narrow_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    brackets: DataFrame,
) -> DataFrame:
    summaries = (
        join_lookup(rows, brackets, keys)
        .groupBy(*brackets.columns)
        .agg(
            *(_bracket_summary(quantile).alias(quantile.name) for quantile in quantiles)
        )
    )
    return summaries.select(
        *keys, *(bound for q in quantiles for bound in _narrowed_bounds(q))
    )


def _bracket_summary(quantile: Quantile) -> Column:
    """Return the bracket's value count, the quantile's bucket index and the bucket boundaries."""
    value = col(quantile.column)
    value_in_bracket = when(
        (value > col(quantile.low)) & (value < col(quantile.high)), value
    )
    rank = (count(value) - 1) * quantile.probability
    rank_in_bracket = rank - count_if(value <= col(quantile.low))
    probabilities = expr(
        f"array({', '.join(f'{bucket / _SKETCH_BUCKETS}D' for bucket in range(_SKETCH_BUCKETS + 1))})"
    )
    return struct(
        count(value_in_bracket).alias("inside"),
        floor(
            try_divide(rank_in_bracket * _SKETCH_BUCKETS, count(value_in_bracket))
        ).alias("step"),
        percentile_approx(value_in_bracket, probabilities, _SKETCH_ACCURACY).alias(
            "cuts"
        ),
    )


def _narrowed_bounds(quantile: Quantile) -> list[Column]:
    """Return the lower and upper bounds of the narrowed bracket.

    A bound is unchanged if no bucket boundary lies beyond the quantile on that side, or if the
    bracket has too few values to split.
    """
    summary = col(quantile.name)

    def narrow_bound(bound_col: str, index: Column) -> Column:
        can_narrow = (summary["inside"] >= _MIN_VALUES_PER_GROUP) & index.between(
            0, _SKETCH_BUCKETS
        )
        boundary = get(summary["cuts"], index.cast("int"))
        return when(can_narrow, boundary).otherwise(col(bound_col)).alias(bound_col)

    return [
        narrow_bound(quantile.low, least(summary["step"] - 1, lit(_SKETCH_BUCKETS))),
        narrow_bound(quantile.high, greatest(summary["step"] + 2, lit(0))),
    ]
