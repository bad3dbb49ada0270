"""Stream accident files from a landing directory into the silver table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadlake.operators.layers import raw_to_silver
from roadlake.schema import RAW_SCHEMA, SILVER_PARTITIONS
from roadlake.sources.delimited import csv_options
from roadlake.sources.tables import COMPRESSION
from roadlake.streaming.sinks import start


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    checkpoint: str,
    schema: StructType = RAW_SCHEMA,
    available_now: bool = True,
    max_files_per_batch: int = 10_000,
    **dialect: str,
) -> StreamingQuery:
    """Ingest each file in `landing_dir` into the silver table exactly once, across restarts.

    Files must be added atomically, for example by a rename. Changes to processed files are ignored.
    If a file's header does not match `schema`, the stream fails with an error naming the file and
    nothing from that batch is committed. Fix the file and restart to resume.

    The file sink keeps a metadata log alongside its output, so batch jobs must not write to
    `silver_path`.
    """
    raw_df = (
        spark.readStream.schema(schema)
        .options(**csv_options(**dialect), maxFilesPerTrigger=max_files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .csv(landing_dir)
    )
    writer = (
        raw_to_silver(raw_df)
        .writeStream.format("parquet")
        .partitionBy(*SILVER_PARTITIONS)
    )
    writer = writer.options(path=silver_path, compression=COMPRESSION)
    return start(writer, checkpoint, available_now)
