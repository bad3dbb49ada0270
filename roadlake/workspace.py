"""Scratch space for intermediate tables, in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadlake.settings import tuned
from roadlake.sources.storage import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Store = Callable[[DataFrame, str], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is removed when the application exits."""
    folder = _create_folder(spark, purpose)
    folder.remove_on_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared folder that is removed when the context exits."""
    folder = _create_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table only if it really is small.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, purpose)
    )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but remove the scratch table when the context exits."""
    with temporary_folder(rows.sparkSession, purpose) as path:
        yield _materialize_to_parquet(rows, path)


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function like `materialize` whose tables are all removed when the context exits.

    In a multi-step job, use it for intermediate tables and `materialize` only for the final result.
    """
    with ExitStack() as stack:
        yield lambda rows, purpose: stack.enter_context(materialized(rows, purpose))


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Use this for lazily evaluated results, which are computed after a scoped override has ended.
    """
    spark.conf.set(_ARROW_BATCH_SETTING, _get_arrow_batch_size(spark))


def _get_arrow_batch_size(spark: SparkSession) -> str:
    return spark.conf.get(_ARROW_BATCH_SETTING, "4m")


def _create_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(spark, get_shared_folder(spark), f"roadlake-{purpose}")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # By default, shuffle files stay on the executors until garbage collection, and each Python
    # task holds several copies of a 64 MB Arrow batch.
    batch_size_override = tuned(
        spark, _ARROW_BATCH_SETTING, _get_arrow_batch_size(spark)
    )
    with tuned(spark, _SHUFFLE_CLEANUP_SETTING, True), batch_size_override:
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
