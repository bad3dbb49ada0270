"""Readers for legacy exports: delimited files with per-file headers, on disk or in a binary column.

Lines end in LF or CRLF, which the encoding must represent as in ASCII. Bytes that are invalid in
the encoding fail the read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    decode,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from roadlake.operators.rows import with_expensive_columns
from roadlake.schema import STANDARD_FIELDS
from roadlake.sources.lines import (
    parse_fields,
    has_content,
    parse_header,
    read_lines,
    standard_positions,
)

# The encoding of the legacy exports.
LEGACY_ENCODING = "ISO-8859-1"

_TYPICAL_LINE_BYTES = 2**16


def read_archive_folder(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Like `read_archives`, but read files of any size in splits, with the path as `archive_id`."""
    text = regexp_replace(decode(col("value").cast("binary"), encoding), r"\r\z", "")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "line_no"
        ),
        text.alias("line_text"),
    )
    return read_lines(lines).withColumnRenamed("file_id", "archive_id")


def read_archives(
    archives: DataFrame, encoding: str = "UTF-8", piece_bytes: int = 2**20
) -> DataFrame:
    """Parse each data line of `file_bytes` into `archive_id` and the standard fields, by header.

    The task that reads a file only splits it into chunks at line boundaries. The chunks are
    rebalanced before decoding and parsing, so one very large export does not create a straggler.
    """

    def decode_lines(chunk: Column) -> Column:
        return F.filter(split(decode(chunk, encoding), "\r?\n"), has_content)

    files = with_expensive_columns(
        archives, {"file_bytes": _split_into_chunks(piece_bytes)}
    )
    files = files.withColumn(
        "names", parse_header(get(decode_lines(get("file_bytes", 0)), 0))
    )
    chunks = files.withColumn("positions", standard_positions("names")).select(
        "archive_id",
        "positions",
        posexplode_outer("file_bytes").alias("piece_no", "piece"),
    )
    lines = chunks.hint("rebalance", "archive_id", "piece_no").select(
        "archive_id",
        "positions",
        "piece_no",
        posexplode(decode_lines(col("piece"))).alias("line_no", "line_text"),
    )
    data_lines = lines.filter(col("piece_no") + col("line_no") > 0)
    return parse_fields(data_lines).select("archive_id", *STANDARD_FIELDS)


def _split_into_chunks(piece_bytes: int) -> Column:
    """Split `file_bytes` at the next line boundary after every `piece_bytes`; drop blank chunks."""
    content = col("file_bytes")
    size = length("file_bytes")

    def find_line_boundary(offset: Column) -> Column:
        def bytes_to_newline(max_bytes: Column) -> Column:
            lookahead = content.substr(offset + 1, max_bytes).cast("string")
            return octet_length(substring_index(lookahead, "\n", 1))

        distance = bytes_to_newline(lit(_TYPICAL_LINE_BYTES))
        newline_offset = offset + when(
            distance < _TYPICAL_LINE_BYTES, distance
        ).otherwise(bytes_to_newline(size))
        return when(offset > 0, newline_offset + 1).otherwise(0)

    def extract_chunk(offset: Column) -> Column:
        start = find_line_boundary(offset)
        end = find_line_boundary(offset + piece_bytes)
        return content.substr(start + 1, end - start)

    chunks = transform(sequence(lit(0), size, lit(piece_bytes)), extract_chunk)
    return F.filter(chunks, lambda chunk: length(btrim(chunk, lit(b" \r\n"))) > 0)
