"""Write deduplicated messages and death toll alerts from the update feed to append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from roadlake.functions.parsing import to_int
from roadlake.operators.feed import id_block, filter_valid_ids, is_upsert
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete
from roadlake.schema import FEED_SCHEMA, SILVER_SCHEMA
from roadlake.sources.tables import rebalance_partitions, read_partitions, write_table
from roadlake.streaming.sinks import append_deduplicated, start_foreach_batch
from roadlake.workspace import materialized, create_scratch_folder

ALERT_SCHEMA = StructType(
    [
        FEED_SCHEMA["update_id"],
        SILVER_SCHEMA["id"],
        FEED_SCHEMA["received_at"],
        StructField("known_deaths", IntegerType()),
        StructField("reported_deaths", IntegerType()),
    ]
)


def store_messages_once(
    feed: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append feed messages to a table unchanged, deduplicating redeliveries."""
    return start_foreach_batch(
        feed,
        lambda batch_df: append_deduplicated(batch_df, path),
        checkpoint,
        available_now,
    )


def raise_death_toll_alerts(
    feed: DataFrame,
    silver: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per upsert that reports more deaths than any silver row for its accident.

    Silver is aggregated once at startup into a snapshot partitioned by id range, and each batch
    reads only the partitions it needs. Messages are compared only with this snapshot, so later
    messages never retract an alert.
    """
    grouped_by_id = drop_incomplete(silver, ["id", "mortos"]).groupBy("id")
    snapshot_df = grouped_by_id.agg(F.max("mortos").alias("known_deaths")).withColumn(
        "id_block", id_block()
    )
    snapshot_path = create_scratch_folder(silver.sparkSession, "known-deaths")
    write_table(
        rebalance_partitions(snapshot_df, ["id_block"]), snapshot_path, ["id_block"]
    )
    upserts = filter_valid_ids(feed.filter(is_upsert())).select(
        "update_id", "id", "received_at", to_int("mortos").alias("reported_deaths")
    )

    def append_alerts(batch_df: DataFrame) -> None:
        (blocks,) = batch_df.agg(collect_set(id_block())).first()
        lookup_df = read_partitions(
            batch_df.sparkSession, snapshot_path, snapshot_df.schema, "id_block", blocks
        )
        joined_df = join_lookup(batch_df, lookup_df, ["id"]).select(*ALERT_SCHEMA.names)
        increases_df = joined_df.filter(col("reported_deaths") > col("known_deaths"))
        with materialized(increases_df, "alerts") as alerts:
            append_deduplicated(alerts, path)

    return start_foreach_batch(upserts, append_alerts, checkpoint, available_now)
