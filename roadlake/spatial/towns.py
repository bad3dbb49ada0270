"""Detect and repair coordinate outliers based on their distance from the town's median location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    inline,
    lit,
    overlay,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from roadlake.functions.geo import distance_km, has_valid_coordinates
from roadlake.functions.parsing import parse_decimal_comma, to_int
from roadlake.operators.joins import join_lookup
from roadlake.operators.quantiles import Quantile, exact_quantiles
from roadlake.schema import COORDINATE_FIELDS
from roadlake.workspace import materialize

TOWN_KEYS = ("uf", "municipio")
TOWN_RADIUS_KM = 100

_CENTRE_COLUMNS = ("town_latitude", "town_longitude")


def town_centres(points: DataFrame, min_rows: int = 3) -> DataFrame:
    """Return the median coordinates of each town with at least `min_rows` rows.

    `points` should be backed by a materialized table.
    """
    medians = [
        Quantile(centre, name, 0.5)
        for centre, name in zip(_CENTRE_COLUMNS, COORDINATE_FIELDS)
    ]
    centres = exact_quantiles(points, TOWN_KEYS, medians, [count("*").alias("rows")])
    return materialize(
        centres.filter(col("rows") >= min_rows).drop("rows"), "town-centres"
    )


def find_location_outliers(
    silver_df: DataFrame, radius_km: float = TOWN_RADIUS_KM
) -> DataFrame:
    """Return rows with valid coordinates more than `radius_km` from their town centre."""
    points = silver_df.filter(has_valid_coordinates()).select(
        "id", *TOWN_KEYS, *COORDINATE_FIELDS
    )
    points = materialize(points, "located")
    return (
        join_lookup(points, town_centres(points), TOWN_KEYS)
        .withColumn("distance_km", distance_km(*_CENTRE_COLUMNS, *COORDINATE_FIELDS))
        .filter(col("distance_km") > radius_km)
    )


def repair_coordinates(
    bronze_df: DataFrame, radius_km: float = TOWN_RADIUS_KM
) -> DataFrame:
    """Return complete bronze rows outside their town's radius that can be repaired to lie within it.

    A missing sign, a missing or extra separator and swapped fields all preserve the digits. Each
    coordinate therefore gets the sign and decimal position that bring it closest to the town
    centre. Latitude and longitude are `swapped` if that reduces the distance further.
    """
    raw_cols = [f"{name}_text" for name in COORDINATE_FIELDS]
    df = bronze_df.select(to_int("id").alias("id"), *TOWN_KEYS, *COORDINATE_FIELDS)
    df = materialize(
        df.withColumnsRenamed(dict(zip(COORDINATE_FIELDS, raw_cols))), "coordinates"
    )
    df = df.withColumns(
        dict(zip(COORDINATE_FIELDS, map(parse_decimal_comma, raw_cols)))
    )

    is_in_town = has_valid_coordinates() & (
        distance_km(*_CENTRE_COLUMNS, *COORDINATE_FIELDS) <= radius_km
    )
    outliers = join_lookup(
        df, town_centres(df.filter(has_valid_coordinates())), TOWN_KEYS
    ).filter(~is_in_town)
    candidates = array(
        _repair_candidate(*raw_cols, swapped=False),
        _repair_candidate(*reversed(raw_cols), swapped=True),
    )
    return outliers.select(
        "id",
        *TOWN_KEYS,
        *raw_cols,
        inline(_nearest_candidate_within(candidates, radius_km)),
    ).select("id", *TOWN_KEYS, *raw_cols, *COORDINATE_FIELDS, "swapped", "distance_km")


def _repair_candidate(latitude_col: str, longitude_col: str, swapped: bool) -> Column:
    return struct(
        lit(swapped).alias("swapped"),
        _repair_sign_and_decimal(latitude_col, col("town_latitude")).alias("latitude"),
        _repair_sign_and_decimal(longitude_col, col("town_longitude")).alias(
            "longitude"
        ),
    )


def _repair_sign_and_decimal(raw_col: str, centre: Column) -> Column:
    """Choose the sign and decimal position that bring the coordinate closest to `centre`.

    Values already within one degree of the centre are kept, since either sign is plausible near 0.
    """
    parsed = parse_decimal_comma(raw_col)
    digits = regexp_replace(raw_col, "[^0-9]", "")

    def build_candidate(integer_digits: Column) -> Column:
        magnitude = overlay(digits, lit("."), integer_digits + 1, 0).try_cast("double")
        value = when(centre < 0, -magnitude).otherwise(magnitude)
        return struct(F.abs(value - centre).alias("off"), value.alias("value"))

    nearest = array_min(transform(lit([1, 2, 3]), build_candidate))["value"]
    return when(F.abs(parsed - centre) <= 1, parsed).otherwise(nearest)


def _nearest_candidate_within(candidates: Column, radius_km: float) -> Column:
    """Return an array holding the candidate nearest to the town centre, with its `distance_km`.

    The array is empty if no candidate is within `radius_km`.
    """

    def add_distance(candidate: Column) -> Column:
        distance = distance_km(
            *_CENTRE_COLUMNS, candidate["latitude"], candidate["longitude"]
        )
        fields = (
            candidate[name].alias(name) for name in ("swapped", *COORDINATE_FIELDS)
        )
        return struct(distance.alias("distance_km"), *fields)

    within_radius = F.filter(
        transform(candidates, add_distance), lambda x: x["distance_km"] <= radius_km
    )
    return F.slice(sort_array(within_radius), 1, 1)
