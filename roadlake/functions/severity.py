"""Severity labels and casualty measures."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, lit, replace, try_divide, when

from roadlake.functions.columns import ColumnOrName, as_column, sum_or_zero
from roadlake.functions.parsing import to_double, to_int
from roadlake.schema import PLACEHOLDER

# Labels written by `repair_severity`, most severe first. Unlike source labels, they are unaccented.
FATAL = "Com Vitimas Fatais"
INJURED = "Com Vitimas Feridas"
UNINJURED = "Sem Vitimas"
REPAIRED_LABELS = (FATAL, INJURED, UNINJURED)
SOURCE_LABELS = ("Com Vítimas Fatais", "Com Vítimas Feridas", "Sem Vítimas")


def implied_severity(
    deaths: ColumnOrName, minor_injuries: ColumnOrName, serious_injuries: ColumnOrName
) -> Column:
    """Infer the severity label from casualty counts, which may be strings or integers.

    Deaths are parsed as integers and injuries as doubles. A condition with an unparseable operand
    does not match, so 2 minor injuries and an unknown number of serious ones yield `UNINJURED`.
    """
    has_deaths = to_int(deaths) > 0
    has_injuries = to_double(minor_injuries) + to_double(serious_injuries) > 0
    return when(has_deaths, FATAL).when(has_injuries, INJURED).otherwise(UNINJURED)


def repair_severity(
    label: ColumnOrName,
    deaths: ColumnOrName,
    minor_injuries: ColumnOrName,
    serious_injuries: ColumnOrName,
    sentinel: str = PLACEHOLDER,
) -> Column:
    """Impute labels equal to `sentinel` from casualty counts; keep other labels, even if wrong."""
    label = as_column(label)
    return when(
        label == sentinel, implied_severity(deaths, minor_injuries, serious_injuries)
    ).otherwise(label)


def has_placeholder_label() -> Column:
    """Check whether a row's severity label is the placeholder."""
    return col("classificacao_acidente") == PLACEHOLDER


def strip_label_accent(label: ColumnOrName) -> Column:
    """Strip the accent from a source label so it matches `REPAIRED_LABELS`."""
    return replace(as_column(label), lit("í"), lit("i"))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total * 100` without rounding or clamping, or null if the total is 0."""
    return try_divide(as_column(part), as_column(total)) * 100


def build_aggregates(*measures: str) -> list[Column]:
    """Build the named silver aggregates, so that all reports share the same definitions."""
    aggregates = {
        "accidents": count("*"),
        "fatal_accidents": count_if(col("mortos") > 0),
        "people": sum_or_zero("pessoas"),
        "deaths": sum_or_zero("mortos"),
        "injured": sum_or_zero("feridos"),
    }
    return [aggregates[name].alias(name) for name in measures]
