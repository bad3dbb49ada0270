"""Read and write delimited text files with a header. Columns are read as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

SEPARATOR = ";"
QUOTE = '"'


def csv_options(
    sep: str = SEPARATOR, encoding: str = "UTF-8", escape: str = QUOTE
) -> dict[str, str]:
    """Return the accident files' CSV options for batch reads, streaming reads and writes.

    Whitespace is preserved. A quote inside a quoted field is doubled, so a backslash is an ordinary
    character; pass a backslash as `escape` for files that use it to escape quotes. A header that
    does not match the schema raises an error instead of having its columns mapped by position.
    """
    return {
        "sep": sep,
        "encoding": encoding,
        "quote": QUOTE,
        "escape": escape,
        "header": "true",
        "enforceSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **dialect: str
) -> DataFrame:
    """Read a file, or a directory of files with the same header, without schema inference.

    Column names come from the header unless a `schema` is given. An empty field is null, a short
    line is padded with nulls and extra fields are ignored. See `csv_options` for `dialect`.
    """
    reader = spark.read.options(**csv_options(**dialect))
    df = reader.csv(path, schema=schema)
    # Spark appends the column index to empty or duplicate names, which then fail its own header
    # validation. In that case, compare the files' headers with each other instead.
    if schema is None and any(
        name.endswith(str(index)) for index, name in enumerate(df.columns)
    ):
        extended_schema = StructType([*df.schema]).add("_surplus", "string")
        _validate_headers_match(
            reader.csv(path, schema=extended_schema, header=False), path
        )
        return reader.csv(path, schema=df.schema, header=True, enforceSchema=True)
    return df


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", **dialect: str
) -> None:
    """Write a directory of CSV files that round-trips through `read_csv`."""
    df.write.options(**csv_options(**dialect)).csv(path, mode=mode)


def _validate_headers_match(lines: DataFrame, path: str) -> None:
    first_split_lines = lines.filter(col("_metadata.file_block_start") == 0).select(
        col("_metadata.file_path").alias("file"),
        lower(to_json(struct("*"))).alias("names"),
        monotonically_increasing_id().alias("place"),
    )
    headers = first_split_lines.groupBy("file").agg(
        min_by("names", "place").alias("names")
    )
    examples = [row.file for row in headers.dropDuplicates(["names"]).take(2)]
    if len(examples) > 1:
        raise ValueError(
            f"In {path}, a header does not conform to another: see {examples}"
        )
