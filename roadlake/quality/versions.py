"""Duplicate ids and record versions in the extract, the silver layer and the update feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from roadlake.functions.columns import as_column, concat_matching_names
from roadlake.operators.feed import filter_valid_ids, is_upsert
from roadlake.operators.joins import join_lookup, never_broadcast
from roadlake.operators.ordering import add_sequence_columns
from roadlake.operators.rows import drop_incomplete
from roadlake.schema import DETAIL_FIELDS
from roadlake.workspace import materialize


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, distinct version count and differing columns."""
    records = filter_valid_ids(raw).select("id", *_comparable_details())
    # Find the duplicate ids first to avoid shuffling the full text of all other rows twice.
    duplicate_ids = records.groupBy("id").count().filter(col("count") > 1).select("id")
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    versions = (
        join_lookup(records, duplicate_ids, ["id"], "left_semi")
        .groupBy(records.columns)
        .count()
    )
    differing = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in DETAIL_FIELDS}
    )
    return versions.groupBy("id").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        differing.alias("differing_columns"),
    )


def deduplicate_by_severity(silver: DataFrame) -> DataFrame:
    """Keep the row with the most deaths, then injuries, per id and add a `source_rows` count.

    The remaining columns break ties, so the result does not depend on row order.
    """
    severity_cols = ("mortos", "feridos")
    tiebreakers = [
        as_column(name) for name in silver.columns if name not in ("id", *severity_cols)
    ]
    return (
        drop_incomplete(silver, ["id"])
        .groupBy("id")
        .agg(
            F.max(struct(*severity_cols, *tiebreakers)).alias("gravest"),
            count("*").alias("source_rows"),
        )
        .select("id", "gravest.*", "source_rows")
        .select(*map(as_column, silver.columns), "source_rows")
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return one row per message with its per-accident version number and changed columns.

    Only the update ids are sorted. Each record is then joined to its previous version on the unique
    `update_id`, so an accident with many versions does not cause skew.
    """
    envelopes = (
        filter_valid_ids(feed)
        .select("update_id", "id", "received_at", "change_kind")
        .distinct()
    )
    versions = add_sequence_columns(envelopes, "id", "update_id")
    details = any_value(array(*_comparable_details()))
    records = never_broadcast(feed.groupBy("update_id").agg(details.alias("record")))

    # Join each first version to itself, since a null join key would send them all to one task.
    version_pairs = (
        versions.withColumn("earlier_id", coalesce("previous", "update_id"))
        .join(records.toDF("earlier_id", "earlier"), "earlier_id")
        .withColumn("earlier", when(col("previous").isNotNull(), col("earlier")))
        .join(records, "update_id")
    )
    change_flags = {
        name: col("record")[index] != col("earlier")[index]
        for index, name in enumerate(DETAIL_FIELDS)
    }
    return version_pairs.select(
        "update_id",
        "id",
        col("position").cast("int").alias("version_no"),
        "received_at",
        "change_kind",
        col("next").alias("next_update_id"),
        (col("next").isNull() & is_upsert()).alias("is_current"),
        concat_matching_names(change_flags).alias("changed_columns"),
    )


def _comparable_details() -> list[Column]:
    """Return the detail columns with nulls replaced by empty strings, as both mean missing."""
    return [coalesce(name, lit("")).alias(name) for name in DETAIL_FIELDS]
