"""Parquet tables with Hive-style partitioning. A table supports one writer at a time.

`write_table`, `append_table` and `replace_partitions` write rows that can be recomputed, so an
interrupted write can simply be retried. `rewrite_partitions` writes rows derived from the table
itself, so it stages a complete copy of them until the table has been replaced.
"""

import secrets
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roadlake.settings import tuned
from roadlake.sources import storage

COMPRESSION = "snappy"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark skips names that start with an underscore when it reads a table.
_REWRITES_DIR = "_rewrites"
_EMPTIED = "_emptied"
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with its partition columns; a `schema` sets their types and skips inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Collection[int],
) -> DataFrame:
    """Read the top-level partitions with the given values, without listing files in any others."""
    names = {f"{column}={value}" for value in values} & {
        *storage.list_names(spark, path)
    }
    if not names:
        return spark.createDataFrame([], schema).limit(0)
    partition_paths = (f"{path}/{name}" for name in sorted(names))
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = 2**38
) -> DataFrame:
    """Read a table's files as a stream, in micro-batches of 256 GB by default."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been written at the path."""
    return bool(_list_visible_names(spark, path))


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so that a small partition becomes one file and a skewed one gets many writers.

    Without this, every task writes a file to every partition that it has rows for.
    """
    return rows.hint("rebalance", *partition_by)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = COMPRESSION,
) -> None:
    """Overwrite the whole table, including partitions that are absent from `rows`.

    An empty table stays readable. Raises `FileExistsError` if the directory has non-table content,
    because Spark's overwrite would delete it.
    """
    for name in _list_visible_names(rows.sparkSession, path):
        if "=" not in name and not name.endswith(".parquet"):
            raise FileExistsError(f"{path} is not a Parquet table: it holds {name}")
    with _balanced_scan_tasks(rows.sparkSession), _concurrent_writers(
        rows.sparkSession
    ):
        _build_overwrite_writer(rows, partition_by, "static", compression).parquet(path)
    _preserve_schema_if_empty(rows, path, partition_by)


def append_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table as new files."""
    recover_pending_rewrites(rows.sparkSession, path, partition_by)
    # Use a random attempt id, or Hadoop would also commit task output left by a killed append.
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.partitionBy(*partition_by).parquet(
        path, mode="append", compression=COMPRESSION
    )
    _preserve_schema_if_empty(rows, path, partition_by)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
    recover_pending_rewrites(rows.sparkSession, path, partition_by)
    with _concurrent_writers(rows.sparkSession):
        _build_overwrite_writer(rows, partition_by, "dynamic").parquet(path)


def rewrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: Collection[int] = ()
) -> None:
    """Overwrite partitions with rows derived from them, without losing data if interrupted.

    The rows are staged inside the table directory in their final file layout. Call
    `recover_pending_rewrites` before reading the table to complete any interrupted rewrite.

    `scope` lists the integer partition values to truncate if `rows` has no data for them.
    """
    spark = rows.sparkSession
    stage = storage.ManagedFolder(spark, f"{path}/{_REWRITES_DIR}", "stage")
    with _balanced_scan_tasks(spark), _concurrent_writers(spark):
        writer = rows.write.partitionBy(*partition_by)
        writer.parquet(stage.path, mode="append", compression=COMPRESSION)
    staged_partitions = _list_visible_names(spark, stage.path)
    for folder in {f"{partition_by[0]}={value}" for value in scope}.difference(
        staged_partitions
    ):
        _write_empty_partition(rows, f"{stage.path}/{_EMPTIED}/{folder}", partition_by)
    storage.touch(spark, f"{stage.path}/{_READY}")
    _publish(spark, stage.path, path, partition_by)
    stage.remove()


def recover_pending_rewrites(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Publish any fully staged output left by an interrupted `rewrite_partitions`.

    The staging directory is only marked as published; it can be deleted manually afterwards.
    """
    for name in storage.list_names(spark, f"{path}/{_REWRITES_DIR}"):
        stage = f"{path}/{_REWRITES_DIR}/{name}"
        if {_READY, _CLEARED} & {*storage.list_names(spark, stage)}:
            _publish(spark, stage, path, partition_by)


def _publish(
    spark: SparkSession, stage: str, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite each partition with its smallest staged file via Spark, then move in the rest.

    This way only Spark ever deletes a table's files, and most rows are still encoded only once.
    """
    partitions = _list_files_by_size(spark, stage, len(partition_by))
    if storage.exists(spark, f"{stage}/{_READY}"):
        if smallest_files := [f"{stage}/{files[0]}" for files in partitions]:
            # Read partition values as strings so that they round-trip to the same directory names.
            partition_fields = (
                StructField(name, StringType()) for name in partition_by
            )
            reader = spark.read.schema(
                StructType(
                    [*read_table(spark, smallest_files[0]).schema, *partition_fields]
                )
            )
            overwrite_df = reader.option("basePath", stage).parquet(*smallest_files)
            with _concurrent_writers(spark):
                _build_overwrite_writer(overwrite_df, partition_by, "dynamic").parquet(
                    path
                )
        for folder in storage.list_names(spark, f"{stage}/{_EMPTIED}"):
            empty_df = read_table(spark, f"{stage}/{_EMPTIED}/{folder}")
            _write_empty_partition(empty_df, f"{path}/{folder}", partition_by)
        storage.rename(spark, f"{stage}/{_READY}", f"{stage}/{_CLEARED}")
    for file in (file for files in partitions for file in files[1:]):
        storage.rename(spark, f"{stage}/{file}", f"{path}/{file}")
    storage.rename(spark, f"{stage}/{_CLEARED}", f"{stage}/{_PUBLISHED}")


def _list_files_by_size(spark: SparkSession, path: str, depth: int) -> list[list[str]]:
    """List each partition's data files, relative to the table root, smallest first."""
    if not depth:
        sizes = storage.get_file_sizes(spark, path)
        return [sorted(sizes, key=lambda name: (sizes[name], name))]
    return [
        [f"{folder}/{file}" for file in files]
        for folder in _list_visible_names(spark, path)
        for files in _list_files_by_size(spark, f"{path}/{folder}", depth - 1)
    ]


def _list_visible_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]


def _preserve_schema_if_empty(
    template_df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write an empty partition if the table has no files, so that readers can infer its schema.

    A partitioned write of zero rows produces no data files.
    """
    if not has_data(template_df.sparkSession, path):
        folder = "/".join(f"{name}={NULL_PARTITION}" for name in partition_by)
        _write_empty_partition(template_df, f"{path}/{folder}", partition_by)


def _write_empty_partition(
    template_df: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    _build_overwrite_writer(
        template_df.drop(*partition_by).limit(0), (), "static"
    ).parquet(folder)


@contextmanager
def _balanced_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Bin-pack a write's input files into tasks by actual size; caller settings take precedence.

    By default Spark adds a 4 MB open cost to each file and packs the largest first. Bronze file
    sizes are heavily skewed, so one task would get all the large states. Spark also assigns a task
    up to 128 MB of Parquet, which expands to gigabytes if the task has to sort the rows.
    """
    with _default_conf(spark, _OPEN_COST_SETTING, "64k"):
        with _default_conf(spark, _SCAN_BYTES_SETTING, "32m"):
            yield


def _concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Enable concurrent output file writers in each task; caller settings take precedence.

    By default a task first sorts all its rows by partition, even if they share one partition. With
    concurrent writers it sorts only the rows that remain once it reaches its eighth partition.
    """
    return _default_conf(spark, _OPEN_WRITERS_SETTING, "8")


def _default_conf(
    spark: SparkSession, setting: str, value: str
) -> AbstractContextManager:
    return tuned(spark, setting, spark.conf.get(setting, value))


def _build_overwrite_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    mode: str,
    compression: str = COMPRESSION,
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    return writer.options(partitionOverwriteMode=mode, compression=compression)
