"""Build edges between events that are close in space and time, without enumerating all close pairs.

Events are binned into cells small enough that any two events in a cell are close, and each event is
connected to the minimum id in its cell. Two neighbouring cells need only one edge if any pair
across them is close, which their bounding boxes usually determine. Otherwise, events are compared
pairwise if either cell is small, and pairs of dense cells are subdivided. The edges yield the same
connected components as all close pairs would, but their count stays linear in the number of events
regardless of density.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadlake.functions import cubes
from roadlake.functions.geo import EARTH_RADIUS_KM, distance_km
from roadlake.operators.joins import join_lookup
from roadlake.schema import COORDINATE_FIELDS
from roadlake.workspace import Store, materialize, scratch_tables

EVENTS_PER_LEAF = 8

# Block size for the neighbouring-cell join: width in cells and duration in time slots.
_BLOCK_CELLS = 16
_BLOCK_SLOTS = 6

_EDGE_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class ProximityCriteria:
    """Events are close if they match on `keys` and are at most `seconds` and `km` apart."""

    keys: Sequence[str]
    seconds: int
    km: float

    @property
    def cell(self) -> list[str]:
        return ["slot", *self.keys, "cube"]

    def in_time(self, a: Column, b: Column) -> Column:
        """Return whether two event sets, each within one time slot, have a pair close in time."""
        return greatest(a["first"] - b["last"], b["first"] - a["last"]) <= self.seconds

    def is_possible(self, a: Column, b: Column) -> Column:
        """Return whether two cells may contain a close pair."""
        min_distance = cubes.min_box_distance(a["box"], b["box"])
        return self.in_time(a, b) & (
            min_distance <= cubes.chord_km(self.km) + cubes.TOLERANCE_KM
        )

    def is_certain(self, a: Column, b: Column) -> Column:
        """Return whether two cells that pass `is_possible` must contain a close pair."""
        return (
            cubes.max_box_distance(a["box"], b["box"])
            <= cubes.chord_km(self.km) - cubes.TOLERANCE_KM
        )


def build_proximity_edges(
    events: DataFrame,
    criteria: ProximityCriteria,
    leaf_size: int = EVENTS_PER_LEAF,
    keep: Store = materialize,
) -> DataFrame:
    """Build `src`, `dst` edges with the same connected components as all close pairs of events.

    `events` needs the key columns, `id`, `second`, `latitude` and `longitude`, all non-null. It is
    read more than once, so pass a materialized DataFrame. `keep` materializes the result.
    """
    with scratch_tables() as store:
        return keep(_build_edges(events, criteria, leaf_size, store), "links")


def _build_edges(
    events: DataFrame, criteria: ProximityCriteria, leaf_size: int, store: Store
) -> DataFrame:
    cube_size = (cubes.chord_km(criteria.km) - cubes.TOLERANCE_KM) / math.sqrt(3)
    events = events.withColumn("slot", floor(col("second") / criteria.seconds))
    events = cubes.add_cartesian_coordinates(
        store(_drop_isolated_events(events, criteria), "events")
    ).withColumns(
        {
            "cube": cubes.cube_index(cube_size),
            "first": col("second"),
            "last": col("second"),
        }
    )
    cells = events.groupBy(*criteria.cell).agg(
        *_extent_aggregates(),
        F.min("id").alias("leader"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    )
    cells = store(cells, "cells")

    multi_event_cells = cells.filter("is_shared").select(
        *criteria.cell, col("leader").alias("src")
    )
    edges = [
        join_lookup(events, multi_event_cells, criteria.cell).select(
            "src", col("id").alias("dst")
        )
    ]

    pairs = _find_candidate_cell_pairs(cells, criteria, cube_size)
    a, b = col("a"), col("b")
    while True:
        confirmed_edges, unresolved_pairs = _classify_by_bounding_box(
            pairs, criteria, store
        )
        events = store(
            _aggregate_cell_positions(events, unresolved_pairs, criteria), "positions"
        )
        is_leaf = (least(a["size"], b["size"]) <= leaf_size) | lit(
            cube_size < cubes.TOLERANCE_KM
        )
        edges += [
            confirmed_edges,
            _compare_events(unresolved_pairs.filter(is_leaf), events, criteria),
        ]

        dense_pairs = unresolved_pairs.filter(~is_leaf)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        cube_size /= 2
        pairs = _subdivide_cell_pairs(dense_pairs, events, criteria, cube_size)
        events = events.withColumn("cube", cubes.cube_index(cube_size))


def _drop_isolated_events(events: DataFrame, criteria: ProximityCriteria) -> DataFrame:
    """Drop events with no other event in the same or adjacent time slots and latitude bands.

    Bands are `criteria.km` wide, so both events of every close pair are kept. Filtering on time
    alone is not selective enough: as volume grows over the same period, fewer events are alone in
    their slot. Each window spans two slots and has one row per slot and band, regardless of the
    event count.
    """
    band_width = math.degrees((criteria.km + cubes.TOLERANCE_KM) / EARTH_RADIUS_KM)
    binned_events = events.withColumn("band", floor(col("latitude") / band_width))
    bin_cols = [*criteria.keys, "slot", "band"]
    slot = col("slot")
    band = col("band")
    bins = binned_events.groupBy(*bin_cols).agg(
        (F.min("id") < F.max("id")).alias("is_shared")
    )
    bins = bins.withColumn("shift", explode(array(lit(0), lit(1))))
    band_window = Window.partitionBy("window", *criteria.keys).orderBy("band")
    band_gap = least(
        band - lag(band).over(band_window), lead(band).over(band_window) - band
    )
    candidate_bins = (
        bins.withColumn("window", slot + col("shift"))
        .withColumn("busy", col("is_shared") | (band_gap <= 1))
        .filter("busy")
        .withColumn("slot", col("window") - col("shift"))
    )
    return join_lookup(binned_events, candidate_bins, bin_cols, "left_semi").drop(
        "band"
    )


def _extent_aggregates() -> list[Column]:
    return [
        count("*").alias("size"),
        *_time_span_aggregates(),
        cubes.bounding_box().alias("box"),
    ]


def _time_span_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def _cell_struct(cube_col: str) -> Column:
    return struct("slot", col(cube_col).alias("cube"), "size", "first", "last", "box")


def _find_candidate_cell_pairs(
    cells: DataFrame, criteria: ProximityCriteria, cube_size: float
) -> DataFrame:
    """Find the cell pairs `a`, `b` that may contain close events, with their candidate edge.

    Each cell is assigned to the block containing its bounding box's minimum corner. On the other
    side of the join, it is replicated to every block that could contain a neighbour's corner. The
    number of cells per block is bounded regardless of the event count.
    """
    cells_with_corner = cells.withColumns(
        {axis: col(f"box.min_{axis}") for axis in cubes.AXES}
    )
    block_size = cube_size * _BLOCK_CELLS
    search_radius = cubes.chord_km(criteria.km) + cube_size + cubes.TOLERANCE_KM

    def period_index(slot_offset: int) -> Column:
        return floor((col("slot") + slot_offset) / _BLOCK_SLOTS)

    blocked_cells = cells_with_corner.select(
        xxhash64(*criteria.keys, cubes.cube_index(block_size), period_index(0)).alias(
            "block"
        ),
        *criteria.keys,
        col("leader").alias("src"),
        _cell_struct("cube").alias("a"),
    )
    cell_periods = cells_with_corner.withColumn(
        "period", explode(sequence(period_index(-1), period_index(0)))
    )
    replicated_cells = cubes.explode_neighbour_cubes(
        cell_periods, "visited", block_size, search_radius
    ).select(
        xxhash64(*criteria.keys, "visited", "period").alias("block"),
        *criteria.keys,
        col("leader").alias("dst"),
        _cell_struct("cube").alias("b"),
    )
    a, b = col("a"), col("b")
    is_ordered = (a["slot"] < b["slot"]) | (
        (a["slot"] == b["slot"]) & (col("src") < col("dst"))
    )
    return (
        blocked_cells.join(replicated_cells, ["block", *criteria.keys])
        .filter(is_ordered & (col("src") != col("dst")) & criteria.is_possible(a, b))
        .select(*criteria.keys, *_EDGE_COLUMNS, "a", "b")
    )


def _classify_by_bounding_box(
    pairs: DataFrame, criteria: ProximityCriteria, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the edges confirmed by bounding boxes and the cell pairs that remain unresolved."""
    is_unresolved = ~criteria.is_certain(col("a"), col("b"))
    unresolved_struct = when(is_unresolved, struct(*criteria.keys, "a", "b")).alias(
        "doubt"
    )
    pairs = store(pairs.select(*_EDGE_COLUMNS, unresolved_struct), "cell-pairs")
    confirmed_edges = pairs.filter(col("doubt.a.slot").isNull()).select(*_EDGE_COLUMNS)
    unresolved_pairs = pairs.filter(col("doubt.a.slot").isNotNull()).select(
        *_EDGE_COLUMNS, "doubt.*"
    )
    unresolved_pairs = join_lookup(
        unresolved_pairs, confirmed_edges.distinct(), _EDGE_COLUMNS, "left_anti"
    )
    return confirmed_edges, store(unresolved_pairs, "doubtful-pairs")


def _aggregate_cell_positions(
    events: DataFrame, pairs: DataFrame, criteria: ProximityCriteria
) -> DataFrame:
    """Aggregate the events in the paired cells to one row per position and time slot."""
    cells = (
        pairs.select(*criteria.keys, inline(array("a", "b")))
        .select(*criteria.cell)
        .distinct()
    )
    cell_events = join_lookup(events, cells, criteria.cell, "left_semi")
    return cell_events.groupBy(*criteria.cell, *COORDINATE_FIELDS, *cubes.AXES).agg(
        *_time_span_aggregates()
    )


def _expand_cell_pairs(
    pairs: DataFrame, cell_items: DataFrame, criteria: ProximityCriteria
) -> DataFrame:
    """Expand each cell pair `a`, `b` to all combinations of their `item` values in `cell_items`."""
    for side in ("a", "b"):
        keyed_pairs = pairs.withColumns(
            {"slot": col(f"{side}.slot"), "cube": col(f"{side}.cube")}
        )
        pairs = join_lookup(
            keyed_pairs.drop(side), cell_items, criteria.cell
        ).withColumnRenamed("item", side)
    return pairs.select(*criteria.keys, *_EDGE_COLUMNS, "a", "b")


def _compare_events(
    pairs: DataFrame, events: DataFrame, criteria: ProximityCriteria
) -> DataFrame:
    event_struct = struct("first", "last", *COORDINATE_FIELDS).alias("item")
    a, b = col("a"), col("b")
    distance = distance_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
    event_pairs = _expand_cell_pairs(
        pairs, events.select(*criteria.cell, event_struct), criteria
    )
    return (
        event_pairs.filter(criteria.in_time(a, b) & (distance <= criteria.km))
        .select(*_EDGE_COLUMNS)
        .distinct()
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, events: DataFrame, criteria: ProximityCriteria, cube_size: float
) -> DataFrame:
    """Subdivide the paired cells spatially and return the subcell pairs that may be close.

    Time slots need no subdivision: their first and last seconds make the time check exact.
    """
    subcells = events.groupBy(
        *criteria.cell, cubes.cube_index(cube_size).alias("part")
    ).agg(*_extent_aggregates())
    subcell_pairs = _expand_cell_pairs(
        pairs,
        subcells.select(*criteria.cell, _cell_struct("part").alias("item")),
        criteria,
    )
    return subcell_pairs.filter(criteria.is_possible(col("a"), col("b")))
