"""Queries that run each reader, filter and conversion in isolation on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadlake import dataset
from roadlake.functions import dates, parsing, severity
from roadlake.operators import layers, rows
from roadlake.schema import (
    BRONZE_PARTITIONS,
    COORDINATE_FIELDS,
    INTEGER_FIELDS,
    PLACEHOLDER,
    STANDARD_FIELDS,
)
from roadlake.sources.archives import LEGACY_ENCODING, read_archives
from roadlake.sources.lines import read_lines


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landing file records as strings, mapping columns by each file's own header."""
    return read_lines(dataset.table(spark, data_dir, "landing_lines"))


def csv_scan_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the legacy ISO-8859-1 exports as strings, preserving accents."""
    return read_archives(
        dataset.table(spark, data_dir, "archive_files"), LEGACY_ENCODING
    )


def json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each bronze row as a JSON object, with keys in the stored table's column order."""
    non_partition_cols = [
        name for name in STANDARD_FIELDS if name not in BRONZE_PARTITIONS
    ]
    bronze_df = dataset.bronze(spark, data_dir)
    return rows.to_json_rows(bronze_df.select(*non_partition_cols, *BRONZE_PARTITIONS))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, time string and combined timestamp of each silver row."""
    return rows.select_columns(
        dataset.silver(spark, data_dir), "id", "horario", "data_horario"
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with no nulls in any column."""
    return dataset.load_complete_bronze(spark, data_dir)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that have an accident type, even if other values are missing."""
    raw_df = dataset.load_raw_extract(spark, data_dir)
    return layers.to_bronze(
        rows.drop_incomplete(raw_df, ["tipo_acidente"], empty_is_missing=True)
    )


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a missing accident type."""
    raw_df = dataset.load_raw_extract(spark, data_dir)
    return layers.to_bronze(
        rows.filter_missing(raw_df, "tipo_acidente", empty_is_missing=True)
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows whose severity label is the placeholder."""
    raw_df = dataset.load_raw_extract(spark, data_dir)
    return layers.to_bronze(
        rows.filter_equal(raw_df, "classificacao_acidente", PLACEHOLDER)
    )


def count_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null accident types and placeholder labels before and after cleaning, in one row."""
    bronze_df = dataset.bronze(spark, data_dir)
    flagged_df = bronze_df.withColumns(
        {
            "complete": rows.has_values(bronze_df.columns),
            "was_na": severity.has_placeholder_label(),
        }
    )
    is_complete = col("complete")
    was_na = col("was_na")
    has_null_type = col("tipo_acidente").isNull()
    return rows.count_matching(
        layers.repair_labels(flagged_df),
        bronze_rows=lit(True),
        bronze_null_type=has_null_type,
        bronze_na_label=was_na,
        complete_rows=is_complete,
        complete_null_type=is_complete & has_null_type,
        complete_na_label=is_complete & was_na,
        remaining_na_label=is_complete & severity.has_placeholder_label(),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct severity labels in silver."""
    return rows.distinct_values(
        dataset.silver(spark, data_dir), "classificacao_acidente"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary silver rows."""
    return rows.preview(dataset.silver(spark, data_dir))


def type_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast bronze rows to the silver data types without dropping rows or repairing labels."""
    return layers.apply_types(dataset.bronze(spark, data_dir))


def km_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's raw `km` string and its value parsed with decimal commas enabled."""
    complete_df = dataset.load_complete_bronze(spark, data_dir).withColumn(
        "km_text", col("km")
    )
    silver_df = layers.transform_bronze(complete_df, km_decimal_comma=True)
    return silver_df.select("id", "data_inversa", "uf", "br", "km_text", "km")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date string and parsed date."""
    return _load_normalised_records(spark, data_dir).select(
        "id",
        col("data_inversa").alias("date_text"),
        parsing.parse_date("data_inversa").alias("data_inversa"),
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date and year partition value."""
    dates_df = parse_date(spark, data_dir)
    return dates_df.select(
        "id", "data_inversa", dates.year_of("data_inversa").alias("ano")
    )


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date, time string and combined timestamp."""
    timestamp = parsing.combine_date_time("data_inversa", "horario").alias(
        "data_horario"
    )
    return dataset.bronze(spark, data_dir).select(
        "id", "data_inversa", "horario", timestamp
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed integer fields."""
    integer_cols = [parsing.to_int(name).alias(name) for name in INTEGER_FIELDS]
    return dataset.load_raw_extract(spark, data_dir).select(*integer_cols)


def cast_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw `km` string and the float parsed with default options."""
    return _load_normalised_records(spark, data_dir).select(
        "id", col("km").alias("km_text"), parsing.to_float("km").alias("km")
    )


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's coordinates as doubles."""
    coordinate_cols = [
        parsing.parse_decimal_comma(name).alias(name) for name in COORDINATE_FIELDS
    ]
    return _load_normalised_records(spark, data_dir).select("id", *coordinate_cols)


def repair_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's severity label before and after repair."""
    records_df = _load_normalised_records(spark, data_dir).withColumn(
        "source_label", col("classificacao_acidente")
    )
    return layers.repair_labels(records_df).select(
        "id", "source_label", "classificacao_acidente"
    )


def fatality_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity and fatality percentage of each silver row."""
    return dataset.silver(spark, data_dir).select(
        "id", "classificacao_acidente", "pessoas", "mortos", "percentual_fatalidades"
    )


def _load_normalised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.normalise_records(dataset.load_raw_extract(spark, data_dir))
