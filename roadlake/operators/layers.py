"""Raw-to-bronze and bronze-to-silver transformations.

Every step is a projection or a filter, so it needs no shuffle and works in both batch and
streaming jobs. Columns that a step does not reference pass through unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor

from roadlake.functions.columns import built_once, isolate_codegen
from roadlake.functions.dates import year_of
from roadlake.functions.geo import parse_road_marker
from roadlake.functions.parsing import (
    combine_date_time,
    empty_to_null,
    parse_date,
    parse_decimal_comma,
    to_float,
    to_int,
)
from roadlake.functions.severity import percentage, repair_severity
from roadlake.operators.rows import drop_incomplete, has_values, with_expensive_columns
from roadlake.schema import COORDINATE_FIELDS, INTEGER_FIELDS, STANDARD_FIELDS


def normalise_records(raw: DataFrame) -> DataFrame:
    """Lowercase the standard column names and convert empty strings to null."""
    names = [
        name.lower() if name.lower() in STANDARD_FIELDS else name
        for name in raw.columns
    ]
    string_columns = tuple(
        name for name, (_, dtype) in zip(names, raw.dtypes) if dtype == "string"
    )
    return raw.toDF(*names).withColumns(dict(_empty_to_null_columns(string_columns)))


def add_date_and_year(df: DataFrame) -> DataFrame:
    """Parse `data_inversa` as a date and derive the year column `ano`."""
    parsed = df.withColumn("data_inversa", parse_date("data_inversa"))
    return parsed.withColumn("ano", year_of("data_inversa"))


def to_bronze(raw: DataFrame) -> DataFrame:
    """Convert all raw records to bronze, parsing the date and leaving other fields as strings."""
    return add_date_and_year(normalise_records(raw))


def repair_labels(df: DataFrame) -> DataFrame:
    """Replace the placeholder severity label with one derived from the casualty counts."""
    return df.withColumn("classificacao_acidente", _repaired_label())


def clean(bronze: DataFrame) -> DataFrame:
    """Drop rows with any null, then repair severity labels while the counts are still strings."""
    return repair_labels(drop_incomplete(bronze))


@built_once
def conversions(km_decimal_comma: bool = False, /) -> Mapping[str, Column]:
    """Map each typed silver column to the expression that derives it from bronze columns."""
    return {
        **{name: isolate_codegen(to_int(name)) for name in INTEGER_FIELDS},
        **{
            name: isolate_codegen(parse_decimal_comma(name))
            for name in COORDINATE_FIELDS
        },
        "km": isolate_codegen(to_float("km", decimal_comma=km_decimal_comma)),
        "data_horario": combine_date_time("data_inversa", "horario"),
    }


def apply_types(df: DataFrame, km_decimal_comma: bool = False) -> DataFrame:
    """Cast numeric columns and add `data_horario`. Invalid values become null; rows are kept."""
    return df.withColumns(dict(conversions(km_decimal_comma)))


def add_fatality_percentage(typed: DataFrame) -> DataFrame:
    """Add deaths as a percentage of the people involved."""
    return typed.withColumn("percentual_fatalidades", percentage("mortos", "pessoas"))


def transform_bronze(bronze: DataFrame, km_decimal_comma: bool = False) -> DataFrame:
    """Repair, cast and enrich bronze rows without dropping any."""
    return add_fatality_percentage(apply_types(repair_labels(bronze), km_decimal_comma))


def to_silver(bronze: DataFrame, km_decimal_comma: bool = False) -> DataFrame:
    """Drop incomplete bronze rows, then repair, cast and enrich the rest."""
    return transform_bronze(drop_incomplete(bronze), km_decimal_comma)


def has_bad_date() -> Column:
    """Return whether a raw record has a non-empty date that cannot be parsed. Never null."""
    return (
        empty_to_null("data_inversa").isNotNull() & parse_date("data_inversa").isNull()
    )


def is_complete_record(names: Sequence[str] = STANDARD_FIELDS) -> Column:
    """Return whether a raw record has a valid date and no empty field in `names`. Never null."""
    return (
        has_values(names, empty_is_missing=True)
        & parse_date("data_inversa").isNotNull()
    )


def to_complete_bronze(raw: DataFrame) -> DataFrame:
    """Return the rows of `drop_incomplete(to_bronze(raw))`, allowing Parquet predicate pushdown."""
    complete = drop_incomplete(raw, empty_is_missing=True)
    parsed = with_expensive_columns(
        complete, {"data_inversa": parse_date("data_inversa")}
    )
    return drop_incomplete(parsed, ["data_inversa"]).withColumn(
        "ano", year_of("data_inversa")
    )


def raw_to_silver(raw: DataFrame, km_decimal_comma: bool = False) -> DataFrame:
    """Convert raw records directly to silver, for jobs that do not persist a bronze table."""
    return transform_bronze(to_complete_bronze(raw), km_decimal_comma)


def to_road_silver(bronze: DataFrame) -> DataFrame:
    """Return silver rows with a known road location, adding `marker` and whole-kilometre `post`.

    Takes complete bronze rows as input, because silver's `km` loses markers that were written
    with a decimal comma.
    """
    silver = transform_bronze(
        with_expensive_columns(bronze, {"marker": parse_road_marker("km")})
    )
    with_location = drop_incomplete(silver, ["br", "marker"])
    return with_location.withColumn("post", floor("marker").cast("int"))


@built_once
def _empty_to_null_columns(names: tuple[str, ...]) -> Mapping[str, Column]:
    return {name: empty_to_null(name) for name in names}


@built_once
def _repaired_label() -> Column:
    return repair_severity(
        "classificacao_acidente", "mortos", "feridos_leves", "feridos_graves"
    )
