"""Recover values that fail strict parsing, and detect dates with day and month swapped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    floor,
    make_date,
    percentile_approx,
    regexp_replace,
    when,
    year,
)

from roadlake.functions.columns import concat_matching_names
from roadlake.functions.parsing import parse_date, parse_time, to_float, to_int
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete, with_expensive_columns
from roadlake.schema import COUNT_FIELDS
from roadlake.workspace import materialize

RegexReplacement = tuple[str, str]

_TRIM = (r"^\s+|\s+\z", "")
_ZERO_PAD = (r"\b([0-9])\b", "0$1")

# Maps each field to its parser and the ordered regex replacements that normalise its input.
_RECOVERY_RULES: dict[
    str, tuple[Callable[[Column], Column], Sequence[RegexReplacement]]
] = {
    "data_inversa": (
        parse_date,
        [_TRIM, _ZERO_PAD, (r"^([0-9]{4})-([0-9]+)-([0-9]+)\z", "$3/$2/$1")],
    ),
    "horario": (parse_time, [_TRIM, _ZERO_PAD, (r"^([0-9]+:[0-9]+)\z", "$1:00")]),
    "br": (to_int, [(r"(?i)^\s*BR[- ]?", "")]),
    "km": (
        to_float,
        [(r"(?i)^\s*km", ""), _TRIM, (r"\.([0-9]{3},)", "$1"), (",", ".")],
    ),
    **dict.fromkeys(COUNT_FIELDS, (to_int, [(r",0+\s*\z", "")])),
}


def recover_values(raw: DataFrame) -> DataFrame:
    """Repair unparseable but unambiguous source values, and list them in `recovered_columns`.

    Handles `2024-01-08` and `5/3/2023`, `8:05`, `BR-116`, `km 12`, `12,5` and `1.020,5`, and a
    count of `2,0`. Values that silver already parses by default, or that still fail after the
    rewrite, are unchanged. Without the added column, the result is a drop-in replacement for `raw`.
    """
    rewritten = with_expensive_columns(
        raw,
        {
            f"_{name}": _rewrite_unparseable(col(name), *rule)
            for name, rule in _RECOVERY_RULES.items()
        },
    )
    candidates = {
        f"_{name}": (col(f"_{name}"), parse)
        for name, (parse, _) in _RECOVERY_RULES.items()
    }
    parseable = {
        name: when(parse(text).isNotNull(), text)
        for name, (text, parse) in candidates.items()
    }
    validated = with_expensive_columns(rewritten, parseable)
    recovered = concat_matching_names(
        {name: col(f"_{name}").isNotNull() for name in _RECOVERY_RULES}
    )
    return (
        validated.withColumns(
            {name: coalesce(f"_{name}", name) for name in _RECOVERY_RULES}
        )
        .withColumn("recovered_columns", recovered)
        .drop(*(f"_{name}" for name in _RECOVERY_RULES))
    )


def find_month_first_dates(
    silver: DataFrame,
    block_size: int = 32,
    outlier_days: int = 20,
    tolerance_days: int = 7,
) -> DataFrame:
    """Return rows whose date was probably written month first, with a `suggested_date`.

    These dates pass validation, but accident ids are roughly chronological. A date is flagged if
    it is more than `outlier_days` from the median date of its block of `block_size` consecutive
    ids, and within `tolerance_days` of that median once day and month are swapped.
    """
    dates = drop_incomplete(silver, ["id"]).select("id", "uf", "data_inversa")
    dates = materialize(dates, "dates").withColumn(
        "block", floor(col("id") / block_size)
    )
    # Deduplicating to one date per id bounds the block size and keeps percentile_approx exact.
    block_medians = (
        dates.groupBy("block", "id")
        .agg(F.min("data_inversa").alias("day"))
        .groupBy("block")
        .agg(percentile_approx("day", 0.5).alias("typical_date"))
    )

    def days_from_median(name: str) -> Column:
        return F.abs(date_diff(name, "typical_date"))

    day = F.day("data_inversa")
    month = F.month("data_inversa")
    swapped_date = when(day <= 12, make_date(year("data_inversa"), day, month))
    return (
        join_lookup(dates.filter(day <= 12), block_medians, ["block"])
        .withColumn("suggested_date", swapped_date)
        .filter(
            (days_from_median("data_inversa") > outlier_days)
            & (days_from_median("suggested_date") <= tolerance_days)
        )
        .drop("block")
    )


def _rewrite_unparseable(
    text: Column,
    parse: Callable[[Column], Column],
    replacements: Sequence[RegexReplacement],
) -> Column:
    rewritten = text
    for pattern, replacement in replacements:
        rewritten = regexp_replace(rewritten, pattern, replacement)
    return when(parse(text).isNull(), rewritten)
