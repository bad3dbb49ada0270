"""Skew-aware helpers for joining large DataFrames to per-key lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if it is below the session's broadcast threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions of `rows`, but only if both sides come
    directly from a shuffle. A plain equi-join does not reshuffle a lookup that was just grouped by
    the join keys, which silently disables skew handling. Null-safe equality rehashes the keys,
    which keeps it enabled.

    Consecutive joins on the same keys also share a shuffle, so materialize the rows between them.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data and has no skewed keys.

    Spark estimates a derived table's size from its source's compressed size and its column count,
    so it can estimate millions of rows at only a few megabytes.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` if it has at most `max_rows` rows; otherwise hint a sort-merge join.

    Triggers a count. Expects a materialized DataFrame with fixed-width rows.
    """
    return broadcast(df) if df.count() <= max_rows else never_broadcast(df)
