"""Compute accident density on a map grid and group adjacent dense cells into zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, min_by

from roadlake.functions.columns import sum_or_zero
from roadlake.functions.geo import grid_index, has_valid_coordinates
from roadlake.functions.severity import build_aggregates
from roadlake.operators.components import connected_components
from roadlake.operators.joins import join_lookup
from roadlake.workspace import materialize

# A cell's id is `cell_y * _ROW_STRIDE + cell_x`. The stride exceeds the width of the grid, so ids
# are unique and adjacency does not wrap around the edges of the map.
_ROW_STRIDE = 2**32


def compute_grid_density(
    silver_df: DataFrame, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Count accidents and deaths per grid cell at each of `zoom_levels`, in cells per degree."""
    zoom = col("cells_per_degree")
    return (
        silver_df.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(zoom, *_cell(zoom))
        .agg(*build_aggregates("accidents", "deaths"))
    )


def find_dense_zones(
    silver_df: DataFrame, cells_per_degree: int = 100, density_factor: int = 2
) -> DataFrame:
    """Return each dense grid cell with its zone.

    A cell is dense if its accident count is at least `density_factor` times the mean of non-empty
    cells. Dense cells that share an edge or corner form a zone, identified by its lowest-id cell.
    """
    cells = (
        silver_df.filter(has_valid_coordinates())
        .groupBy(*_cell(cells_per_degree))
        .agg(*build_aggregates("accidents"))
    )
    cells = materialize(cells, "map-cells")
    cell_count, accident_count = cells.agg(count("*"), sum_or_zero("accidents")).first()
    threshold = (density_factor * accident_count - 1) // max(cell_count, 1)
    dense_cells = cells.filter(col("accidents") > threshold).withColumn(
        "node", col("cell_y") * _ROW_STRIDE + col("cell_x")
    )

    # Use only positive offsets so each adjacent pair is generated once.
    offsets = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    neighbour_id = explode(array(*(col("node") + offset for offset in offsets)))
    edges = dense_cells.select(
        col("node").alias("src"), neighbour_id.alias("dst")
    ).join(dense_cells.select(col("node").alias("dst")), "dst", "left_semi")
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).select(
        "cell_y",
        "cell_x",
        "accidents",
        "node",
        coalesce("component", "node").alias("zone"),
    )
    zones = labelled_cells.groupBy("zone").agg(
        min_by("cell_y", "node").alias("zone_y"),
        min_by("cell_x", "node").alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("accidents").alias("zone_accidents"),
    )
    return join_lookup(labelled_cells, zones, ["zone"]).drop("node", "zone")


def _cell(cells_per_degree: Column | int) -> list[Column]:
    return [
        grid_index("latitude", cells_per_degree).alias("cell_y"),
        grid_index("longitude", cells_per_degree).alias("cell_x"),
    ]
