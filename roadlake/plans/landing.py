"""Ingest a landing directory, given as a file listing and a DataFrame of lines, into the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    forall,
    format_string,
    get,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from roadlake.functions.parsing import empty_to_null
from roadlake.operators.joins import join_lookup
from roadlake.operators.layers import add_date_and_year, to_silver
from roadlake.plans.lake import CleaningReport, Lake, write_bronze, write_by_year
from roadlake.schema import STANDARD_FIELDS
from roadlake.sources.lines import (
    parse_fields,
    extract_data_lines,
    extract_headers,
    missing_standard_fields,
)
from roadlake.sources.tables import read_table, write_table

ACCEPTED = "accepted"
SUPERSEDED = "superseded"
REJECTED = "rejected"


def validate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file with its header, its `status` and, if not accepted, the `reason`.

    Only the latest delivery of each file name is accepted, and only if its header contains every
    standard field. If it is rejected, there is no fallback to an earlier delivery.
    """
    latest_files = files.groupBy("file_name").agg(
        max_by("file_id", struct("arrived_at", "file_id")).alias("latest_id")
    )
    deliveries = join_lookup(files, latest_files, ["file_name"]).join(
        extract_headers(lines), "file_id", "left"
    )

    is_superseded = col("file_id") != col("latest_id")
    missing_fields = array_join(missing_standard_fields("names"), ",")
    reason = (
        when(is_superseded, format_string("sent again as file %d", "latest_id"))
        .when(col("names").isNull(), "no header")
        .when(missing_fields != "", concat(lit("header lacks "), missing_fields))
    )
    status = (
        when(is_superseded, SUPERSEDED)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return deliveries.withColumns({"status": status, "reason": reason}).drop(
        "latest_id"
    )


def load_landing(files: DataFrame, lines: DataFrame, lake_dir: str) -> CleaningReport:
    """Overwrite the deliveries, bronze and silver tables from the current landing files.

    A full refresh prevents reruns from loading a file twice and removes the rows of superseded
    files. Bronze keeps non-standard columns in `extra_fields`; an empty value there excludes the
    row from silver, like any other missing value.
    """
    spark, lake = files.sparkSession, Lake(lake_dir)
    deliveries = validate_deliveries(files, lines)
    write_table(deliveries, lake.deliveries)

    headers = (
        read_table(spark, lake.deliveries, deliveries.schema)
        .filter(col("status") == ACCEPTED)
        .select(
            "file_id", "header_no", "positions", _extra_columns().alias("extra_columns")
        )
    )
    records = parse_fields(extract_data_lines(lines, headers))
    bronze = add_date_and_year(
        records.select("file_id", *STANDARD_FIELDS, _extra_fields())
    )
    write_bronze(bronze, lake.bronze)

    stored_bronze = read_table(spark, lake.bronze, bronze.schema)
    has_all_extra_values = forall(
        "extra_fields", lambda field: field["value"].isNotNull()
    )
    return write_by_year(
        to_silver(stored_bronze.filter(has_all_extra_values).drop("extra_fields")),
        lake.silver,
    )


def _extra_columns() -> Column:
    """Return the name and index of each header column that is not a standard field."""
    columns = transform(
        "names", lambda name, index: struct(name.alias("name"), index.alias("index"))
    )
    return F.filter(columns, lambda column: ~column["name"].isin(*STANDARD_FIELDS))


def _extra_fields() -> Column:
    def to_field_struct(column: Column) -> Column:
        value = empty_to_null(get("fields", column["index"]))
        return struct(column["name"].alias("name"), value.alias("value"))

    return transform("extra_columns", to_field_struct).alias("extra_fields")
