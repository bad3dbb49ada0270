"""The exploratory pipeline, which casts types first and repairs the severity label last.

Fractional injury counts such as `0.5` are truncated to 0 before the repair, so a few repaired
labels are less severe than in the main pipeline. The output is otherwise identical.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from roadlake.functions.severity import has_placeholder_label
from roadlake.operators.layers import (
    add_fatality_percentage,
    apply_types,
    repair_labels,
)
from roadlake.operators.rows import distinct_values, drop_incomplete
from roadlake.plans.lake import Lake, build_bronze, read_bronze, read_silver
from roadlake.schema import SILVER_PARTITIONS
from roadlake.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationReport:
    """Data quality results of an exploratory run.

    The labels stay in a DataFrame because dirty data may have many distinct values.
    """

    null_types_after_filter: int
    na_labels_before_repair: int
    labels_after_repair: DataFrame


def run_exploration(
    spark: SparkSession, source_path: str, lake_dir: str, **dialect: str
) -> ExplorationReport:
    """Build bronze and exploratory silver from the source file and return a data quality report."""
    lake = Lake(lake_dir)
    build_bronze(spark, source_path, lake.bronze, **dialect)

    observation = Observation()
    typed_df = add_fatality_percentage(
        apply_types(drop_incomplete(read_bronze(spark, lake.bronze)))
    )
    observed_df = typed_df.observe(
        observation,
        count_if(col("tipo_acidente").isNull()).alias("null_types_after_filter"),
        count_if(has_placeholder_label()).alias("na_labels_before_repair"),
    )
    write_table(repair_labels(observed_df), lake.silver, SILVER_PARTITIONS)

    labels = distinct_values(read_silver(spark, lake.silver), "classificacao_acidente")
    write_table(labels, lake.labels)
    logger.info(
        "Explored %s: %s; the labels are listed in %s",
        source_path,
        observation.get,
        lake.labels,
    )
    return ExplorationReport(
        **observation.get,
        labels_after_repair=read_table(spark, lake.labels, labels.schema)
    )
