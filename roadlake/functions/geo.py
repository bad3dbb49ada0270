"""Column expressions for road markers and geographic coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from roadlake.functions.columns import ColumnOrName, as_column
from roadlake.functions.parsing import parse_decimal_comma

EARTH_RADIUS_KM = 6_371.0
MARKER_LIMIT_KM = 10_000

# Roads are keyed by state and highway because kilometre markers reset at each state border.
ROAD_KEY = ("uf", "br")


def parse_road_marker(km_text: ColumnOrName) -> Column:
    """Parse a kilometre marker with a decimal comma or point; null outside [0, `MARKER_LIMIT_KM`)."""
    marker = parse_decimal_comma(km_text)
    return when((marker >= 0) & (marker < MARKER_LIMIT_KM), marker)


def has_valid_coordinates() -> Column:
    """Check whether a silver row's coordinates are in range and not (0, 0). Never returns null."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def grid_index(degrees: ColumnOrName, cells_per_degree: Column | float) -> Column:
    """Return the grid row or column index for a coordinate."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the haversine great-circle distance, which is exactly 0 for equal coordinates."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = cos(radians(latitude)) * cos(radians(other_latitude))
    longitude_term = cos_lat_product * haversine(longitude, other_longitude)
    hav_central_angle = haversine(latitude, other_latitude) + longitude_term
    # Clamp to 1: floating-point error can push antipodal points just outside the domain of asin.
    hav_central_angle = when(hav_central_angle > 1, 1.0).otherwise(hav_central_angle)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(hav_central_angle))
