"""Change data capture (CDC): select each accident's latest feed message and apply it to silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, shiftright, struct

from roadlake.functions.parsing import to_int
from roadlake.operators.joins import join_lookup, never_broadcast
from roadlake.operators.layers import is_complete_record, raw_to_silver
from roadlake.schema import STANDARD_FIELDS

# The `change_kind` that deletes an accident. Every other message is an upsert.
DELETE = "delete"


def is_upsert() -> Column:
    """Return whether a message is an upsert rather than a delete."""
    return col("change_kind") != DELETE


def is_tombstone() -> Column:
    """Return whether a message removes its silver row: a delete or an incomplete upsert."""
    return ~(is_upsert() & is_complete_record())


def id_block() -> Column:
    """Bucket `id` into one of at most 1,024 ranges of 2^22 (about four million) ids."""
    return shiftright("id", 22)


def filter_valid_ids(feed: DataFrame) -> DataFrame:
    """Parse `id` as an integer and drop messages where it is missing or invalid."""
    return feed.withColumn("id", to_int("id")).filter(col("id").isNotNull())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by `id`, keeping the row with the highest `update_id`.

    Uses an aggregate so that ids with many versions are reduced map-side, before the shuffle.
    """
    payload = struct(*(name for name in versions.columns if name != "id"))
    latest = versions.groupBy("id").agg(max_by(payload, "update_id").alias("latest"))
    return latest.select("id", "latest.*")


def deciding_messages(feed: DataFrame) -> DataFrame:
    """Return the message with the highest `update_id` per accident, regardless of arrival order."""
    return get_latest_versions(filter_valid_ids(feed))


def upserts_to_silver(messages: DataFrame) -> DataFrame:
    """Convert complete upsert messages to silver rows, keeping `update_id`."""
    return raw_to_silver(
        messages.filter(is_upsert()).select(*STANDARD_FIELDS, "update_id")
    )


def to_change_records(messages: DataFrame) -> DataFrame:
    """Convert each message to a silver row, or to a tombstone with only `id` and `update_id`."""
    tombstones = messages.filter(is_tombstone()).select("id", "update_id")
    return upserts_to_silver(messages).unionByName(tombstones, allowMissingColumns=True)


def filter_newer_messages(messages: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep messages whose `update_id` is higher than any in `applied` for the same `id`."""
    known = applied.select(
        col("id").alias("known_id"), col("update_id").alias("known_update")
    )
    is_stale = [col("id") == col("known_id"), col("update_id") <= col("known_update")]
    return messages.join(never_broadcast(known), is_stale, "left_anti")


def apply_changes(silver: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `silver`. Expects only the latest message per accident."""
    unchanged = join_lookup(silver, messages.select("id"), ["id"], "left_anti")
    return unchanged.unionByName(upserts_to_silver(messages), allowMissingColumns=True)
