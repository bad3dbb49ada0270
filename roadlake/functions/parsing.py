"""Parse source strings into dates, times and numbers.

Malformed input returns null, regardless of the session's ANSI mode, parser policy or time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    substring_index,
    timestamp_seconds,
    try_to_date,
    unix_date,
    when,
)

from roadlake.functions.columns import ColumnOrName, as_column
from roadlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR

SOURCE_DATE_FORMAT = "dd/MM/yyyy"

_SOURCE_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_TIME_OF_DAY = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_WHOLE_AND_FRACTION = r"^\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"
_FRACTION_ONLY = r"^\s*[+-]?\.[0-9]+\s*\z"
# Spark's casts trim these characters as if they were whitespace.
_CONTROL_CHARACTER = r"[\p{Cntrl}&&\S]"


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving whitespace and the placeholder unchanged."""
    text = as_column(text)
    return when(text != "", text)


def parse_date(text: ColumnOrName, fmt: str = SOURCE_DATE_FORMAT) -> Column:
    """Parse a date that strictly matches `fmt`; return null for `5/3/2023` or `31/02/2023`."""
    text = as_column(text)
    if fmt != SOURCE_DATE_FORMAT:
        return try_to_date(text, fmt)
    # Casting an ISO date string is twice as fast as parsing with a format pattern.
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(_SOURCE_DATE), iso_date.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse strict `HH:mm:ss` as seconds since midnight; return null for `8:05:00` or `24:00:00`."""
    text = as_column(text)
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(
        text.rlike(_TIME_OF_DAY), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def combine_date_time(date: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and a time string into a UTC timestamp; return null if the time is invalid."""
    midnight = unix_date(as_column(date)).cast("long") * SECONDS_PER_DAY
    return timestamp_seconds(midnight + parse_time(time_text))


def to_int(text: ColumnOrName) -> Column:
    """Trim and parse a 32-bit integer, truncating decimals; null for `2,0`, `1e1` or overflow."""
    text = as_column(text).cast("string")
    # Fast path: plain digits skip the regex. Non-numeric strings such as the placeholder skip the
    # cast, which is slow when it fails.
    integer_part = (
        when(_has_plain_ends(text) & ~text.contains("."), text)
        .when(text.rlike(_WHOLE_AND_FRACTION), substring_index(text, ".", 1))
        .when(text.rlike(_FRACTION_ONLY), "0")
    )
    return integer_part.try_cast("int")


def to_double(text: ColumnOrName) -> Column:
    """Parse a double with an optional exponent; return null if it uses a decimal comma."""
    return _to_number(as_column(text), "double", decimal_comma=False)


def to_float(text: ColumnOrName, decimal_comma: bool = False) -> Column:
    """Parse a 32-bit float; return null for `12,5` unless `decimal_comma` is set."""
    return _to_number(as_column(text), "float", decimal_comma)


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a double with a decimal comma or point; return null for `1.234,5`."""
    return _to_number(as_column(text), "double", decimal_comma=True)


def _to_number(text: Column, data_type: str, decimal_comma: bool) -> Column:
    text = text.cast("string")
    normalised = replace(text, lit(","), lit(".")) if decimal_comma else text
    return when(
        _has_plain_ends(text) | ~text.rlike(_CONTROL_CHARACTER), normalised
    ).try_cast(data_type)


def _has_plain_ends(text: Column) -> Column:
    """Check whether a string starts like a number and ends in a digit. Much cheaper than a regex."""
    return (text >= "+") & (text < ":") & lit("0123456789").contains(text.substr(-1, 1))
