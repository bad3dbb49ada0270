"""Approximate aggregations and sampling."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.geo import ROAD_KEY
from roadlake.functions.severity import build_aggregates
from roadlake.operators.rows import has_values
from roadlake.schema import COORDINATE_FIELDS

SAMPLED_COLUMNS = (
    "id",
    "data_inversa",
    "horario",
    "tipo_acidente",
    "classificacao_acidente",
)

_STRATUM = ("ano", "uf")

# 2^15 buckets give a HyperLogLog sketch a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def estimate_distinct(silver: DataFrame) -> DataFrame:
    """Estimate distinct counts of ids, positions and towns, per year and in total (`grain`).

    The total merges the yearly sketches, so the rows are read once and only sketches are shuffled.
    """
    position_hash = when(has_values(COORDINATE_FIELDS), xxhash64(*COORDINATE_FIELDS))
    sketch_inputs = {
        "approx_ids": col("id"),
        "approx_positions": position_hash,
        "approx_towns": xxhash64("uf", "municipio"),
    }
    yearly = silver.groupBy("ano").agg(
        *build_aggregates("accidents"),
        *(
            hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    total = yearly.agg(
        lit("total").alias("grain"),
        sum_or_zero("accidents").alias("accidents"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketches = yearly.withColumn("grain", lit("year")).unionByName(
        total, allowMissingColumns=True
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in sketch_inputs]
    return sketches.select("grain", "ano", "accidents", *estimates)


def estimate_marker_quartiles(
    road_accidents: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of the accidents' kilometre markers for each road."""
    quartiles = percentile_approx("marker", [0.25, 0.5, 0.75], round(1 / rank_error))
    return road_accidents.groupBy(*ROAD_KEY).agg(
        *build_aggregates("accidents"),
        quartiles[0].alias("km_p25"),
        quartiles[1].alias("km_p50"),
        quartiles[2].alias("km_p75"),
    )


def find_frequent_posts(
    road_accidents: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return the kilometre posts with at least `1 / support_denominator` of all accidents.

    The road network bounds the cardinality of posts, so partial aggregation is as cheap as a
    frequent-items sketch, and `approx_accidents` is in fact exact.
    """
    post_counts = road_accidents.groupBy(*ROAD_KEY, "post").agg(
        count("*").alias("approx_accidents")
    )
    total = post_counts.agg(F.sum("approx_accidents")).scalar()
    return post_counts.withColumn("total_accidents", total).where(
        col("approx_accidents") * support_denominator >= col("total_accidents")
    )


def stratified_sample(
    silver: DataFrame, size: int = 20, seed: int = 0, place: str | None = None
) -> DataFrame:
    """Sample `size` rows per year and state without replacement, numbered by `draw_no`.

    Uses bottom-k sampling: every row, including each duplicate, gets its own hash, and the lowest
    hashes are selected. The hash covers the row's values and the row position column named by
    `place`, which distinguishes duplicates, so the same seed gives the same sample regardless of
    partitioning. Without `place`, the position is a partition-dependent row id.
    """
    row_position = place or monotonically_increasing_id()
    sample_key = xxhash64(lit(seed), *_STRATUM, *SAMPLED_COLUMNS, row_position)
    candidates = silver.select(
        *_STRATUM,
        *SAMPLED_COLUMNS,
        sample_key.alias("lot"),
        lit(1).cast("long").alias("rows"),
    )
    stratum_window = Window.partitionBy(*_STRATUM)
    return (
        candidates.mapInArrow(
            partial(_sample_bottom_k, size=size), candidates.schema.toNullable()
        )
        .withColumn("stratum_rows", F.sum("rows").over(stratum_window))
        .withColumn(
            "draw_no",
            row_number().over(stratum_window.orderBy("lot", *SAMPLED_COLUMNS)),
        )
        .where(col("draw_no") <= size)
        .select(*_STRATUM, "draw_no", "stratum_rows", *SAMPLED_COLUMNS)
    )


def _sample_bottom_k(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Keep the `size` rows with the lowest hashes per stratum within one partition.

    The count of dropped rows is added to `rows` in each stratum's last retained row.
    """
    reservoir: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*reservoir, batch])
        rows = rows.sort_by([(name, "ascending") for name in (*_STRATUM, "lot")])
        strata = rows.select(_STRATUM).to_pandas().groupby(list(_STRATUM), dropna=False)
        sample_indices = np.flatnonzero(strata.cumcount() < size)
        counts = np.add.reduceat(rows["rows"].to_numpy(), sample_indices)
        reservoir = [
            pa.record_batch(
                [*rows.take(sample_indices).columns[:-1], counts], rows.schema
            )
        ]
    yield from reservoir
