"""A 3D Cartesian grid index for distance searches.

Chord length increases with great-circle distance, so searches can prune with axis-aligned bounding
boxes and need no special handling at the poles or the antimeridian. All distances are in km.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from roadlake.functions.geo import EARTH_RADIUS_KM

AXES = ("x", "y", "z")

# Exceeds the floating-point error of any distance computed here. Pruning includes this margin, so
# borderline cases are always decided by the great-circle formula.
TOLERANCE_KM = 1e-9


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def add_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add Earth-centred `x`, `y` and `z` coordinates computed from `latitude` and `longitude`."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return df.withColumns(
        {
            "x": xy_radius * cos(longitude),
            "y": xy_radius * sin(longitude),
            "z": EARTH_RADIUS_KM * sin(latitude),
        }
    )


def cube_index(side_km: float) -> Column:
    """Return the index of the grid cube that contains the row's point."""
    return struct(*(floor(col(axis) / side_km).alias(axis) for axis in AXES))


def explode_neighbour_cubes(
    df: DataFrame, output_col: str, side_km: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per grid cube within `radius_km` of its point on every axis."""
    for axis in AXES:
        first, last = (
            floor((col(axis) + offset) / side_km) for offset in (-radius_km, radius_km)
        )
        df = df.withColumn(f"_{axis}", explode(sequence(first, last)))
    cube = struct(*(col(f"_{axis}").alias(axis) for axis in AXES))
    return df.withColumn(output_col, cube).drop(*(f"_{axis}" for axis in AXES))


def point_box(x: Column, y: Column, z: Column) -> Column:
    """Return a zero-size bounding box for a point."""
    point = zip(AXES, (x, y, z))
    return struct(
        *(
            coord.alias(f"{bound}_{axis}")
            for axis, coord in point
            for bound in ("min", "max")
        )
    )


def bounding_box() -> Column:
    """Aggregate points into their minimum axis-aligned bounding box."""
    aggs = {"min": F.min, "max": F.max}
    return struct(
        *(aggs[bound](axis).alias(f"{bound}_{axis}") for axis in AXES for bound in aggs)
    )


def min_box_distance(box: Column, other: Column) -> Column:
    """Return a lower bound on the Euclidean distance between points in two bounding boxes."""
    return _euclidean_norm(
        [greatest(*_axis_gaps(box, other, axis), lit(0.0)) for axis in AXES]
    )


def max_box_distance(box: Column, other: Column) -> Column:
    """Return an upper bound on the Euclidean distance between points in two bounding boxes."""
    return _euclidean_norm([least(*_axis_gaps(box, other, axis)) for axis in AXES])


def _axis_gaps(box: Column, other: Column, axis: str) -> tuple[Column, Column]:
    return (
        box[f"min_{axis}"] - other[f"max_{axis}"],
        other[f"min_{axis}"] - box[f"max_{axis}"],
    )


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return sqrt(x + y + z)
