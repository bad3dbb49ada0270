"""UTC date and time helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    trunc,
    unix_seconds,
    year,
)

from roadlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def year_of(date: ColumnOrName) -> Column:
    """Extract the year from a date. This is the first partition key of both bronze and silver."""
    return year(as_column(date))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(as_column(date), "month")


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor(unix_seconds(as_column(timestamp)) / period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def is_daytime(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp falls between 06:00:00 and 17:59:59 UTC."""
    return utc_hour(timestamp).between(6, 17)
