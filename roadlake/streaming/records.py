"""Maintain the current silver record for each accident in the update feed.

Each micro-batch appends only its latest version of each accident, and `read_current_records`
deduplicates across batches on read. A delete is stored as a tombstone with only `id` and
`update_id`, so a late-arriving older version cannot restore the accident. The table is partitioned
by id range to avoid hot partitions, and partitions with many appends are compacted to their latest
versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlake.operators.feed import (
    id_block,
    filter_valid_ids,
    get_latest_versions,
    to_change_records,
)
from roadlake.schema import FEED_SCHEMA, SILVER_SCHEMA
from roadlake.sources import storage, tables
from roadlake.streaming.sinks import start_foreach_batch

_BLOCK_COLUMN = "id_block"
_STORED_SCHEMA = StructType([*SILVER_SCHEMA, FEED_SCHEMA["update_id"]]).add(
    _BLOCK_COLUMN, "integer"
)


def track_current_records(
    feed: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    max_appends: int = 64,
) -> StreamingQuery:
    """Start a stream that tracks each accident's highest `update_id`, in any arrival order."""

    def process_batch(batch_df: DataFrame) -> None:
        tables.append_table(
            _get_latest_by_block(to_change_records(batch_df)), path, [_BLOCK_COLUMN]
        )
        (blocks,) = batch_df.agg(collect_set(id_block())).first()
        spark = batch_df.sparkSession
        if to_compact := [
            block
            for block in blocks
            if _count_appends(spark, path, block) > max_appends
        ]:
            existing_df = tables.read_partitions(
                spark, path, _STORED_SCHEMA, _BLOCK_COLUMN, to_compact
            )
            tables.rewrite_partitions(
                _get_latest_by_block(existing_df), path, [_BLOCK_COLUMN]
            )

    return start_foreach_batch(
        filter_valid_ids(feed), process_batch, checkpoint, available_now
    )


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the silver row and `update_id` of accidents whose last message is a complete upsert."""
    latest_df = get_latest_versions(
        tables.read_table(spark, path, _STORED_SCHEMA).drop(_BLOCK_COLUMN)
    )
    return latest_df.filter(col("data_inversa").isNotNull())


def _get_latest_by_block(versions_df: DataFrame) -> DataFrame:
    latest_df = get_latest_versions(versions_df).withColumn(_BLOCK_COLUMN, id_block())
    return tables.rebalance_partitions(latest_df, [_BLOCK_COLUMN])


def _count_appends(spark: SparkSession, path: str, block: int) -> int:
    """Count the distinct writes in a block from its file names, `part-<task>-<write>-...`."""
    file_names = storage.list_names(spark, f"{path}/{_BLOCK_COLUMN}={block}")
    return len({name.split("-")[2] for name in file_names if name.startswith("part-")})
