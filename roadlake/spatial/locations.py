"""Impute missing location fields from nearby accidents and detect duplicate reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds, when

from roadlake.functions.geo import ROAD_KEY, has_valid_coordinates
from roadlake.operators.components import connected_components
from roadlake.operators.joins import join_lookup
from roadlake.operators.nearest import find_nearest_neighbours
from roadlake.operators.proximity import ProximityCriteria, build_proximity_edges
from roadlake.operators.quantiles import Quantile, exact_quantiles
from roadlake.operators.rows import drop_incomplete, filter_missing
from roadlake.schema import COORDINATE_FIELDS
from roadlake.workspace import materialize, scratch_tables

DUPLICATE_CRITERIA = ProximityCriteria(
    keys=("uf", "tipo_acidente"), seconds=600, km=0.3
)


def impute_coordinates(
    accidents_df: DataFrame, max_post_distance: int = 5
) -> DataFrame:
    """Return the rows that lack valid coordinates, with imputed values.

    The values are the median coordinates at `source_post`, the nearest kilometre post that has
    valid ones (the lower post on ties). If there is none within `max_post_distance`, `source_post`
    and the coordinates are null.
    """
    base_cols = ("id", "data_inversa", *ROAD_KEY, "post")
    df = accidents_df.select(
        *base_cols, *COORDINATE_FIELDS, has_valid_coordinates().alias("located")
    )
    df = materialize(df, "road-rows")

    source_posts = materialize(
        _find_nearest_located_posts(df, max_post_distance), "source-posts"
    )
    join_keys = [*ROAD_KEY, "source_post"]
    valid_df = df.filter("located").select(
        *ROAD_KEY, col("post").alias("source_post"), *COORDINATE_FIELDS
    )
    source_points = materialize(
        join_lookup(valid_df, source_posts, join_keys, "left_semi"), "witnesses"
    )
    medians = exact_quantiles(
        source_points,
        join_keys,
        [Quantile(name, name, 0.5) for name in COORDINATE_FIELDS],
    )
    estimates = source_posts.join(medians, join_keys)
    invalid_df = df.filter(~col("located")).select(*base_cols)
    return join_lookup(invalid_df, estimates, [*ROAD_KEY, "post"], "left")


def suggest_highways(silver_df: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Suggest a highway for each row that has valid coordinates but no highway.

    The suggestion comes from the nearest accident with a known highway in the same state.
    """
    join_keys = ("uf", *COORDINATE_FIELDS)
    points = materialize(
        silver_df.filter(has_valid_coordinates()).select("id", *join_keys, "br"),
        "located",
    )
    missing_df = filter_missing(points, "br").drop("br")
    nearest_df = find_nearest_neighbours(
        missing_df, drop_incomplete(points, ["br"]), ["uf"], "br", radius_km
    )
    return join_lookup(
        missing_df,
        nearest_df.withColumnRenamed("br", "suggested_br"),
        join_keys,
        "left",
    )


def group_duplicate_reports(
    silver_df: DataFrame, criteria: ProximityCriteria = DUPLICATE_CRITERIA
) -> DataFrame:
    """Return each id that matches another under `criteria`, with its group (connected component)."""
    events = drop_incomplete(
        silver_df.filter(has_valid_coordinates()), ["id", "data_horario"]
    ).select(
        *criteria.keys,
        "id",
        unix_seconds("data_horario").alias("second"),
        *COORDINATE_FIELDS
    )
    with scratch_tables() as store:
        groups = connected_components(
            build_proximity_edges(store(events, "events"), criteria, keep=store)
        )
    return groups.withColumnsRenamed(
        {"node": "id", "component": "group_id", "size": "group_size"}
    )


def _find_nearest_located_posts(df: DataFrame, max_post_distance: int) -> DataFrame:
    """Map each post that needs imputation to the nearest `source_post` with valid coordinates.

    Posts with no source within `max_post_distance` are omitted.
    """
    posts = df.groupBy(*ROAD_KEY, "post").agg(
        F.max("located").alias("any_located"), F.min("located").alias("all_located")
    )
    post = col("post")
    candidate_post = when(col("any_located"), post)
    road_window = Window.partitionBy(*ROAD_KEY).orderBy("post")
    lower = F.max(candidate_post).over(road_window.rangeBetween(-max_post_distance, 0))
    upper = F.min(candidate_post).over(road_window.rangeBetween(0, max_post_distance))
    nearest_post = when(upper - post < post - lower, upper).otherwise(
        coalesce(lower, upper)
    )
    return (
        posts.withColumn("source_post", nearest_post)
        .filter(~col("all_located") & col("source_post").isNotNull())
        .select(*ROAD_KEY, "post", "source_post")
    )
