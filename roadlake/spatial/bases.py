"""Select rescue base locations by k-means clustering of accident coordinates.

The k-means iterations run on a grid weighted by accident count, whose size levels off as the data
grows. The centroids are then validated against all points and refined only if necessary.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    lit,
    var_pop,
    when,
)

from roadlake.operators.rows import drop_incomplete
from roadlake.schema import COORDINATE_FIELDS
from roadlake.workspace import materialize

# Inclusive bounding box of the service area, in degrees.
SERVICE_AREA = {"latitude": (-34, 6), "longitude": (-74, -34)}

# Both are relative to the spread of the points: their root mean square distance from the mean.
# Within the service area, the spread is at most 29 degrees.
_CELLS_PER_SPREAD = 256
_TOLERANCE = 1 / 300

_NEGLIGIBLE_DEGREES = 1e-9
_GRID_PARTITIONS = 8
_MAX_ITERATIONS = 100

Site = tuple[float, float]


def place_bases(silver_df: DataFrame, num_bases: int = 50, seed: int = 0) -> DataFrame:
    """Return base sites with their assigned `accidents` and total `squared_error` (degrees squared).

    Each site serves at least one accident and lies within 0.1 degrees of its cluster's centroid.
    Fewer than `num_bases` sites are returned only if there are fewer distinct points. Reruns
    produce the same sites.
    """
    points = silver_df.select(*COORDINATE_FIELDS)
    for name, bounds in SERVICE_AREA.items():
        points = points.filter(col(name).between(*bounds))
    # An explicit null filter keeps the generated code for the distance expressions short.
    points = drop_incomplete(materialize(points, "positions"))

    (variance,) = points.agg(var_pop("latitude") + var_pop("longitude")).first()
    spread = math.sqrt(variance or 0)
    has_spread = spread > _NEGLIGIBLE_DEGREES
    sites = (
        _cluster_grid(points, num_bases, spread, seed)
        if has_spread and num_bases > 1
        else []
    )
    tolerance = max(spread * _TOLERANCE, _NEGLIGIBLE_DEGREES)
    for _ in range(_MAX_ITERATIONS):
        sites = sorted(
            sites + _find_farthest_positions(points, sites, num_bases - len(sites))
        )
        clusters_df = _summarise_clusters(points, sites)
        clusters = clusters_df.collect()
        if len(clusters) == len(sites) and all(
            _centroid_shift(row) <= tolerance for row in clusters
        ):
            return silver_df.sparkSession.createDataFrame(
                clusters, clusters_df.schema
            ).drop("mean")
        sites = [tuple(row.mean) for row in clusters]
    raise RuntimeError(f"The sites did not settle within {_MAX_ITERATIONS} passes")


def _cluster_grid(
    points: DataFrame, num_bases: int, spread: float, seed: int
) -> list[Site]:
    """Run weighted k-means on grid cells and return the distinct centroids.

    The cell size is a power of two, so the weighted sums are exact regardless of summation order.
    """
    cell_size = 2.0 ** math.floor(math.log2(spread / _CELLS_PER_SPREAD))
    cell_centre = [
        ((floor(col(name) / cell_size) + 0.5) * cell_size).alias(name)
        for name in COORDINATE_FIELDS
    ]
    grid = (
        points.groupBy(*cell_centre)
        .count()
        .repartition(_GRID_PARTITIONS, *COORDINATE_FIELDS)
        .sortWithinPartitions(*COORDINATE_FIELDS)
        .select(array_to_vector(array(*COORDINATE_FIELDS)).alias("features"), "count")
    )
    kmeans = KMeans(
        k=num_bases,
        weightCol="count",
        seed=seed,
        tol=cell_size / 2,
        maxIter=_MAX_ITERATIONS,
    )
    model = kmeans.fit(grid)
    return list({tuple(centroid.tolist()) for centroid in model.clusterCenters()})


def _find_farthest_positions(
    points: DataFrame, sites: list[Site], limit: int
) -> list[Site]:
    """Return up to `limit` points farthest from their nearest site, to initialise missing sites."""
    if not limit:
        return []
    candidates = _assign_nearest_site(points, sites).filter(col("error") > 0)
    farthest = (
        candidates.distinct().orderBy(desc("error"), *COORDINATE_FIELDS).limit(limit)
    )
    return [(row.latitude, row.longitude) for row in farthest.collect()]


def _assign_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Add the nearest site's `base_no` (lowest on ties) and the squared distance to it as `error`."""
    squared_distances = [
        expr(
            f"pow(latitude - ({latitude!r}D), 2) + pow(longitude - ({longitude!r}D), 2)"
        )
        for latitude, longitude in sites
    ]
    distances_df = points.withColumn("errors", array(*squared_distances, lit(math.inf)))
    error = array_min("errors")
    base_no = array_position("errors", error).cast("int")
    return distances_df.select(
        *COORDINATE_FIELDS, error.alias("error"), base_no.alias("base_no")
    )


def _summarise_clusters(points: DataFrame, sites: list[Site]) -> DataFrame:
    """Return one row per non-empty cluster. Means use decimals to be independent of row order."""
    site_cols, mean_cols = [], []
    for axis, name in enumerate(COORDINATE_FIELDS):
        coordinates = lit([site[axis] for site in sites]).cast("array<double>")
        site_cols.append(get(coordinates, col("base_no") - 1).alias(name))
        average = avg(col(name).cast("decimal(18,15)")).cast("double")
        mean_cols.append(
            when(F.min(name) < F.max(name), average).otherwise(F.min(name))
        )
    return (
        _assign_nearest_site(points, sites)
        .groupBy("base_no")
        .agg(
            *site_cols,
            count("*").alias("accidents"),
            F.sum("error").alias("squared_error"),
            array(*mean_cols).alias("mean"),
        )
    )


def _centroid_shift(cluster: Row) -> float:
    return math.dist((cluster.latitude, cluster.longitude), cluster.mean)
