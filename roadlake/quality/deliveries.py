"""Audit source deliveries: landing file integrity, schema drift and feed reporting delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    countDistinct,
    count_if,
    get,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.dates import SECONDS_PER_HOUR
from roadlake.functions.parsing import combine_date_time, parse_date
from roadlake.operators.feed import filter_valid_ids, is_upsert
from roadlake.operators.joins import join_lookup, never_broadcast
from roadlake.operators.ordering import add_sequence_columns
from roadlake.operators.quantiles import Quantile, exact_quantiles
from roadlake.schema import STANDARD_FIELDS
from roadlake.sources.lines import (
    extract_headers,
    has_content,
    parse_header,
    missing_standard_fields,
    split_fields,
)
from roadlake.workspace import materialize

HOURS_PER_WEEK = 168


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each listed file's header status, ragged row counts and the file it duplicates."""
    width = when(has_content("line_text"), size(split_fields("line_text")))
    summary = lines.groupBy("file_id", width.alias("width")).agg(
        F.count("*").alias("count"),
        F.min(struct("line_no", "line_text")).alias("first"),
        F.sum(xxhash64("line_text").cast("decimal(28,0)")).alias("digest"),
    )
    summary = materialize(summary.join(files, "file_id", "left_semi"), "line-widths")

    header = F.min("first").over(Window.partitionBy("file_id"))["line_text"]
    width = col("width")
    header_width = size("names")
    count = col("count")
    # The line counts include the header, but it can never count as a short or long row.
    file_stats = (
        summary.filter(width.isNotNull())
        .withColumn("header", header)
        .withColumn("names", parse_header("header"))
        .groupBy("file_id", _header_status(col("names")).alias("header_status"))
        .agg(
            (F.sum(count) - 1).alias("data_rows"),
            sum_or_zero(when(width < header_width, count)).alias("short_rows"),
            sum_or_zero(when(width > header_width, count)).alias("long_rows"),
        )
    )
    digests = summary.groupBy("file_id").agg(F.sum("digest").alias("digest"))
    empty_defaults = {
        "header_status": "empty",
        "data_rows": 0,
        "short_rows": 0,
        "long_rows": 0,
    }
    return (
        files.join(file_stats, "file_id", "left")
        .fillna(empty_defaults)
        .join(_find_duplicate_files(digests, lines), "file_id", "left")
        .withColumn("count_matches", col("data_rows") == col("declared_rows"))
        .select("file_id", *empty_defaults, "count_matches", "copy_of")
    )


def _find_duplicate_files(digests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each `file_id` that exactly duplicates an earlier file, with that file as `copy_of`.

    Digests are aggregated from per-line hashes, so no file is ever collected in one place. The
    cheap, order-insensitive `digests` select candidates; order-sensitive 256-bit ones confirm them.
    """
    candidates = _find_digest_matches(digests).select("file_id")
    candidate_lines = join_lookup(lines, candidates, ["file_id"], "left_semi").select(
        "file_id", "line_no", sha2("line_text", 256).alias("line_hash")
    )
    line_hashes = add_sequence_columns(candidate_lines, "file_id", "line_no").select(
        "file_id", sha2(concat_ws(":", "position", "line_hash"), 256).alias("hash")
    )
    chunks = [
        conv(substring("hash", pos, 8), 16, 10).cast("long") for pos in range(1, 64, 8)
    ]
    file_digests = line_hashes.groupBy("file_id").agg(
        array(*map(bit_xor, chunks)).alias("digest")
    )
    duplicates = _find_digest_matches(file_digests).filter(
        col("file_id") != col("copy_of")
    )
    return duplicates.select("file_id", "copy_of")


def report_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report when each column in the listed files was seen and how many rows populate it."""
    # Most lines in a file populate the same fields, so pre-aggregate by that mask.
    field_mask = transform(split_fields("line_text"), lambda field: field != "").alias(
        "pattern"
    )
    mask_counts = (
        lines.filter(has_content("line_text")).groupBy("file_id", field_mask).count()
    )
    filled = when(get("pattern", "place"), col("count"))
    # The counts include the header line, so subtract it.
    column_stats = (
        mask_counts.join(files.join(extract_headers(lines), "file_id"), "file_id")
        .select("*", posexplode("names").alias("place", "column_name"))
        .groupBy("file_id", "arrived_at", "place", "column_name")
        .agg(
            (F.sum("count") - 1).alias("data_rows"),
            (sum_or_zero(filled) - (col("column_name") != "").cast("int")).alias(
                "filled_rows"
            ),
        )
    )
    return column_stats.groupBy("column_name").agg(
        col("column_name").isin(*STANDARD_FIELDS).alias("is_standard"),
        countDistinct("file_id").alias("file_count"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        countDistinct("place").alias("position_count"),
        F.sum("data_rows").alias("data_rows"),
        F.sum("filled_rows").alias("filled_rows"),
    )


def compute_reporting_delays(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarise hours to first report per state, for accidents missing from the extract."""
    event_time = combine_date_time(parse_date("data_inversa"), "horario")
    delay_micros = unix_micros("received_at") - unix_micros(event_time)
    candidates = (
        filter_valid_ids(feed.filter(is_upsert() & (col("uf") != "")))
        .withColumn("hours", delay_micros / (SECONDS_PER_HOUR * 1e6))
        .filter(col("hours").isNotNull())
    )
    first_reports = (
        candidates.groupBy("id")
        .agg(F.min(struct("received_at", "update_id", "uf", "hours")).alias("first"))
        .join(
            never_broadcast(filter_valid_ids(raw).select("id").distinct()),
            "id",
            "left_anti",
        )
        .select("first.uf", "first.hours")
    )
    return exact_quantiles(
        materialize(first_reports, "first-reports"),
        ["uf"],
        [Quantile("median_hours", "hours", 0.5), Quantile("p90_hours", "hours", 0.9)],
        [
            F.count("*").alias("accidents"),
            count_if(col("hours") > HOURS_PER_WEEK).alias("over_week"),
        ],
    )


def _header_status(header_names: Column) -> Column:
    return (
        when(size(missing_standard_fields(header_names)) > 0, "lacking")
        .when(size(header_names) > len(STANDARD_FIELDS), "extra")
        .when(header_names != lit(list(STANDARD_FIELDS)), "reordered")
        .otherwise("standard")
    )


def _find_digest_matches(digests: DataFrame) -> DataFrame:
    """Return the files that share a `digest`, with each group's lowest `file_id` as `copy_of`."""
    groups = digests.groupBy("digest").agg(
        F.min("file_id").alias("copy_of"), F.count("*").alias("files")
    )
    return join_lookup(digests, groups.filter(col("files") > 1), ["digest"])
