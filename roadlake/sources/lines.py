"""Parse delimited files stored as a table of lines: `file_id`, `line_no` and `line_text`.

Each file has its own header, which Spark's file reader does not support: it applies one schema to
every file in a read. Treating the header as data allows any mix of layouts to be read in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    get,
    lit,
    lower,
    ltrim,
    min_by,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from roadlake.functions.columns import ColumnOrName, as_column
from roadlake.functions.parsing import empty_to_null
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import with_expensive_columns
from roadlake.schema import STANDARD_FIELDS
from roadlake.sources.delimited import QUOTE, SEPARATOR

# Matches a separator and the next field, either quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = r';(?:"((?:[^"]++|"")*+)"(?=;|\z)|([^;]*+))'


def has_content(line: ColumnOrName) -> Column:
    """Return whether a line contains anything other than spaces. Used to skip blank lines."""
    return ltrim(as_column(line)) != ""


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. A trailing separator adds an empty field."""
    line = as_column(line)
    # A line never contains a newline, so one can safely replace each separator outside quotes.
    newline_delimited = regexp_replace(
        concat(lit(SEPARATOR), line), _FIELD_PATTERN, "\n$1$2"
    )
    unquoted = replace(substr(newline_delimited, lit(2)), lit(QUOTE * 2), lit(QUOTE))
    return when(line.contains(QUOTE), split(unquoted, "\n")).otherwise(
        split(line, SEPARATOR)
    )


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header line into lowercase column names."""
    return split_fields(lower(as_column(line)))


def standard_positions(names: ColumnOrName) -> Column:
    """Return the index of each standard field in a header, or -1 where it is missing."""
    standard = lit(list(STANDARD_FIELDS))
    return transform(
        standard, lambda name: (array_position(names, name) - 1).cast("int")
    )


def missing_standard_fields(names: ColumnOrName) -> Column:
    """Return the standard fields that are missing from a header."""
    return array_except(lit(list(STANDARD_FIELDS)), names)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into a `fields` array and extract the standard columns by `positions`."""
    fields = col("fields")
    positions = col("positions")
    field_exprs = {
        name: empty_to_null(get(fields, positions[index]))
        for index, name in enumerate(STANDARD_FIELDS)
    }
    return with_expensive_columns(
        lines.withColumn("fields", split_fields("line_text")), field_exprs
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return `file_id`, `header_no`, `names` and `positions` for each file that has a header."""
    first_lines = (
        lines.filter(has_content("line_text"))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("header"),
        )
    )
    headers = first_lines.select(
        "file_id", "header_no", parse_header("header").alias("names")
    )
    return headers.withColumn("positions", standard_positions("names"))


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines of the files in `headers`, joined to their header metadata."""
    joined = join_lookup(lines.filter(has_content("line_text")), headers, ["file_id"])
    return joined.filter(col("line_no") > col("header_no"))


def read_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into `file_id` and the standard fields, mapped by the file's header.

    Fields missing from the header or from a short line are null. Non-standard columns and extra
    fields are dropped.
    """
    return parse_fields(extract_data_lines(lines, extract_headers(lines))).select(
        "file_id", *STANDARD_FIELDS
    )
