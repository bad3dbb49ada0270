"""Exact nearest-neighbour search within a radius, avoiding all-pairs comparison in dense areas.

The search is branch-and-bound, implemented with joins. Each query point is compared with one sample
site per neighbouring cube to get an upper bound, and cubes whose bounding box lies beyond that
bound are pruned. Remaining cubes with few sites are searched exhaustively; dense cubes are
subdivided and searched again.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, struct, xxhash64

from roadlake.functions import cubes
from roadlake.functions.geo import distance_km
from roadlake.operators.joins import join_lookup
from roadlake.schema import COORDINATE_FIELDS
from roadlake.workspace import materialize, scratch_tables

SITES_PER_LEAF = 256

_SPLITS_PER_AXIS = 4


def find_nearest_neighbours(
    query_points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    label_col: str,
    radius_km: float,
    leaf_size: int = SITES_PER_LEAF,
) -> DataFrame:
    """Find the nearest site with matching keys for each position in `query_points`.

    Both inputs need the key columns, `latitude` and `longitude`. Returns these columns for each
    distinct query point with a site within the radius, plus that site's `label_col` and
    `distance_km`. Ties are broken by the smallest label.
    """
    location_cols = [*keys, *COORDINATE_FIELDS]
    search_radius = cubes.chord_km(radius_km) + cubes.TOLERANCE_KM
    cube_size = 2 * search_radius

    query_points = cubes.add_cartesian_coordinates(
        query_points.select(*location_cols).distinct()
    ).withColumn("bound", lit(search_radius))
    candidates = cubes.explode_neighbour_cubes(
        query_points, "cube", cube_size, search_radius
    )
    sites = _filter_to_candidate_cubes(
        cubes.add_cartesian_coordinates(sites.select(*location_cols, label_col)),
        candidates,
        keys,
        cube_size,
    )
    sites = cubes.add_cartesian_coordinates(
        sites.groupBy(*location_cols).agg(F.min(label_col).alias(label_col))
    )

    with scratch_tables() as store:
        matches = []
        while not matches or not candidates.isEmpty():
            sites = store(sites, "sites")
            candidates = store(
                _refine_candidate_cubes(candidates, sites, keys, cube_size), "visits"
            )
            cube_size /= _SPLITS_PER_AXIS
            is_leaf = (col("sites") <= leaf_size) | lit(cube_size < cubes.TOLERANCE_KM)
            matches.append(
                _compute_candidate_distances(
                    candidates.filter(is_leaf), sites, keys, label_col, cube_size
                )
            )
            candidates = candidates.filter(~is_leaf).drop("sites")
            sites = _filter_to_candidate_cubes(sites, candidates, keys, cube_size)

        # The first aggregation needs no sort and reduces the input to the second, which does.
        nearest = (
            reduce(DataFrame.union, matches)
            .groupBy(*location_cols, label_col)
            .agg(F.min("distance_km").alias("distance_km"))
            .filter(col("distance_km") <= radius_km)
            .groupBy(*location_cols)
            .agg(F.min(struct("distance_km", label_col)).alias("nearest"))
            .select(*location_cols, f"nearest.{label_col}", "nearest.distance_km")
        )
        return materialize(nearest, "nearest")


def _filter_to_candidate_cubes(
    sites: DataFrame, candidates: DataFrame, keys: Sequence[str], cube_size: float
) -> DataFrame:
    candidate_cubes = candidates.select(*keys, "cube").distinct()
    binned_sites = sites.withColumn("cube", cubes.cube_index(cube_size))
    return join_lookup(
        binned_sites, candidate_cubes, [*keys, "cube"], "left_semi"
    ).drop("cube")


def _refine_candidate_cubes(
    candidates: DataFrame, sites: DataFrame, keys: Sequence[str], cube_size: float
) -> DataFrame:
    """Replace each candidate cube with the subcubes that may contain the nearest site."""
    sample_site_coords = [
        min_by(axis, xxhash64(*COORDINATE_FIELDS)) for axis in cubes.AXES
    ]
    subcube_index = cubes.cube_index(cube_size / _SPLITS_PER_AXIS).alias("part")
    subcubes = sites.groupBy(
        *keys, cubes.cube_index(cube_size).alias("cube"), subcube_index
    ).agg(
        count("*").alias("sites"),
        cubes.bounding_box().alias("box"),
        cubes.point_box(*sample_site_coords).alias("any_site"),
    )

    query_box = cubes.point_box(*map(col, cubes.AXES))
    is_within_bound = col("gap") <= col("bound")
    sample_distance = (
        cubes.max_box_distance(query_box, col("any_site")) + cubes.TOLERANCE_KM
    )
    return (
        join_lookup(candidates, subcubes, [*keys, "cube"])
        .withColumn("gap", cubes.min_box_distance(query_box, col("box")))
        .filter(is_within_bound)
        .withColumns({"cube": col("part"), "bound": least("bound", sample_distance)})
        .withColumn(
            "bound", F.min("bound").over(Window.partitionBy(*COORDINATE_FIELDS, *keys))
        )
        .filter(is_within_bound)
        .select(*candidates.columns, "sites")
    )


def _compute_candidate_distances(
    candidates: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    label_col: str,
    cube_size: float,
) -> DataFrame:
    binned_sites = sites.select(
        *keys,
        cubes.cube_index(cube_size).alias("cube"),
        label_col,
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
    )
    distance = distance_km(*COORDINATE_FIELDS, "site_latitude", "site_longitude")
    pairs = join_lookup(candidates, binned_sites, [*keys, "cube"])
    return pairs.select(
        *keys, *COORDINATE_FIELDS, label_col, distance.alias("distance_km")
    )
