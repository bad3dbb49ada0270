"""Temporary Spark config overrides for performance tuning. They never affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def tuned(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark setting within the block and restore its previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
