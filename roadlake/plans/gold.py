"""The gold layer: a star schema of accident facts and four dimensions with stable surrogate keys.

Dimensions are append-only and are written before the facts that reference them, so an interrupted
job is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from roadlake.operators.joins import join_lookup
from roadlake.plans.lake import read_silver
from roadlake.schema import COUNT_FIELDS, SILVER_PARTITIONS
from roadlake.sources.tables import append_table, has_data, read_table, write_table
from roadlake.workspace import materialized

# The silver columns that form the natural key of each dimension.
DIMENSIONS = {
    "day": ("data_inversa",),
    "town": ("uf", "municipio"),
    "road": ("uf", "br"),
    "circumstance": (
        "tipo_acidente",
        "causa_acidente",
        "condicao_tempo",
        "classificacao_acidente",
    ),
}

_KEYS = [f"{name}_key" for name in DIMENSIONS]
_MEASURES = (*COUNT_FIELDS, "percentual_fatalidades")


def build_gold(silver: DataFrame, path: str) -> None:
    """Append new members to the `dim_<name>` tables under `path` and overwrite `fact_accident`."""
    facts = silver
    for name, columns in DIMENSIONS.items():
        dimension = _extend_dimension(
            silver.select(*columns).distinct(), f"{name}_key", f"{path}/dim_{name}"
        )
        facts = join_lookup(facts, dimension, columns)
    facts = facts.select("id", "ano", *_KEYS, *_MEASURES)
    write_table(facts, f"{path}/fact_accident", SILVER_PARTITIONS)


def read_star(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table joined to all its dimensions."""
    facts = read_silver(spark, f"{path}/fact_accident")
    for name in DIMENSIONS:
        dimension = read_table(spark, f"{path}/dim_{name}")
        facts = join_lookup(facts.drop(*DIMENSIONS[name]), dimension, [f"{name}_key"])
    attribute_cols = dict.fromkeys(
        column for columns in DIMENSIONS.values() for column in columns
    )
    return facts.select("id", "ano", *_KEYS, *attribute_cols, *_MEASURES)


def _extend_dimension(members: DataFrame, key_col: str, path: str) -> DataFrame:
    """Append new members with surrogate keys above the current maximum and return the dimension."""
    spark, max_key = members.sparkSession, None
    if has_data(spark, path):
        existing_members = read_table(spark, path)
        (max_key,) = existing_members.agg(F.max(key_col)).first()
        members = join_lookup(members, existing_members, members.columns, "left_anti")
    keyed_members = members.withColumn(
        key_col, monotonically_increasing_id() + (max_key or 0) + 1
    )
    with materialized(keyed_members, "new-members") as new_members:
        if max_key is None or not new_members.isEmpty():
            append_table(new_members, path)
    return read_table(spark, path, keyed_members.schema)
