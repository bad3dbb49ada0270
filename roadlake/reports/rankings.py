"""Rankings of roads by deaths and of accidents by severity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number

from roadlake.functions.geo import ROAD_KEY
from roadlake.functions.severity import build_aggregates
from roadlake.operators.joins import join_lookup
from roadlake.operators.rows import drop_incomplete


def rank_deadliest_roads(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's `top_n` roads by deaths, with their prior-year rank among all roads."""
    road_totals = (
        drop_incomplete(silver, ["br"])
        .groupBy("ano", *ROAD_KEY)
        .agg(*build_aggregates("accidents", "deaths"))
    )
    rank_window = Window.partitionBy("ano").orderBy(
        desc("deaths"), desc("accidents"), *ROAD_KEY
    )
    prior_year_window = (
        Window.partitionBy(*ROAD_KEY).orderBy("ano").rangeBetween(-1, -1)
    )
    return (
        road_totals.withColumn("place", row_number().over(rank_window))
        .select("ano", "place", *ROAD_KEY, "accidents", "deaths")
        .withColumn("previous_place", F.max("place").over(prior_year_window))
        .filter(col("place") <= top_n)
    )


def rank_accidents_by_severity(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` fatal accidents per state and year by deaths, then injuries.

    Ties share a rank. Ranks are derived from the accident count at each severity level, because
    ranking the rows directly would send them all to one task whenever most of them tie.
    """
    detail_cols = (
        "id",
        "data_inversa",
        "br",
        "mortos",
        "feridos",
        "percentual_fatalidades",
    )
    accidents = (
        silver.filter(col("mortos") > 0).select("ano", "uf", *detail_cols).distinct()
    )

    level_keys = ("ano", "uf", "mortos", "feridos")
    severity_window = Window.partitionBy("ano", "uf").orderBy(
        desc("mortos"), desc_nulls_last("feridos")
    )
    more_severe_count = F.sum("count").over(severity_window) - col("count")
    top_levels = (
        accidents.groupBy(*level_keys)
        .count()
        .select(*level_keys, (more_severe_count + 1).alias("place"))
        .filter(col("place") <= top_n)
    )
    ranked = join_lookup(accidents, top_levels, level_keys)
    return ranked.select("ano", "uf", col("place").cast("int"), *detail_cols)
