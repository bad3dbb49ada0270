"""Cluster near-duplicates from candidate groups (cells) without materializing all pairs.

The members of a cell are compared within tasks, in tiles of bounded size. For each member, a tile
emits only its link count and the smallest member it is connected to.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from roadlake.operators.components import connected_components, merge_roots
from roadlake.operators.joins import join_lookup
from roadlake.workspace import Store

# A comparison function takes a tile and the row indices of its queries and targets. It yields
# batches of links from queries to other members, in the format returned by `matrix_to_pairs`.
Links = Iterator[np.ndarray]
Compare = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Links]


def matrix_to_pairs(
    adjacency: np.ndarray, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert an adjacency matrix to a 2 x N array with queries in row 0 and targets in row 1."""
    rows, columns = np.nonzero(adjacency)
    return np.stack([queries[rows], targets[columns]])


def required_block_count(block_fraction: Column) -> Column:
    """Aggregate the fraction of a block each member occupies into the number of blocks needed."""
    return least(ceil(F.sum(block_fraction)), count(block_fraction)).cast("int")


def assign_block(block_count_column: str) -> Column:
    """Hash `node` to a block index, given the column that holds its cell's block count."""
    return pmod(F.hash("node"), col(block_count_column))


def partition_into_tiles(
    members: DataFrame, block_fraction: Column, is_query: Column, store: Store
) -> DataFrame:
    """Partition each `cell` into tiles so that each query is paired with every member exactly once.

    `block_fraction` is the fraction of a block a member occupies. A tile holds one block of queries
    and one of targets, so a large cell is spread over many tasks and a small one is a single tile.
    """
    grids = members.groupBy("cell").agg(
        required_block_count(when(is_query, block_fraction)).alias("height"),
        required_block_count(block_fraction).alias("width"),
    )
    # Materialize the grids so their size is known; if they are small, members shuffle only once.
    with_grids = join_lookup(
        members, store(grids.filter(col("height") > 0), "grids"), ["cell"]
    )
    row = assign_block("height")
    column = assign_block("width")
    width = col("width").cast("long")
    query_tiles = sequence(row * width, (row + 1) * width - 1)
    target_tiles = sequence(column.cast("long"), col("height") * width - 1, width)
    tiles = when(is_query, array_union(query_tiles, target_tiles)).otherwise(
        target_tiles
    )
    return with_grids.withColumn("tile", explode(tiles)).withColumns(
        {
            "is_query": is_query & (floor(col("tile") / width) == row),
            "is_target": col("tile") % width == column,
        }
    )


def link_tiles(tiled: DataFrame, compare: Compare) -> DataFrame:
    """Compare each tile's queries with its targets. Each `node` represents `copies` rows.

    For nodes with at least one link, returns `cell`, `node`, `root` (the smallest node connected
    to it within the tile) and `links` (the number of rows it matches as a query).
    """

    def link_tile(table: pa.Table) -> pa.Table:
        (tile,) = table.sort_by("node").combine_chunks().to_batches()
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        queries, targets = (
            np.flatnonzero(tile[flag]) for flag in ("is_query", "is_target")
        )
        roots = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for pairs in (
            compare(tile, queries, targets) if len(queries) * len(targets) else ()
        ):
            np.add.at(link_counts, pairs[0], copies[pairs[1]])
            roots = merge_roots(roots, pairs)
        columns = {
            "cell": tile["cell"],
            "node": nodes,
            "root": nodes[roots],
            "links": link_counts,
        }
        return pa.table(columns).filter(np.bincount(roots)[roots] > 1)

    # Comparison is far slower than reading, so partitions must not be coalesced by data size.
    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiled.repartition(n_partitions, "cell", "tile").groupBy("cell", "tile")
    return tiles.applyInArrow(link_tile, "cell long, node long, root long, links long")


def assign_components(groups: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Add `component_id` and `n_links` to exact-duplicate groups, using the stored tile results.

    Each group has a `node`, its row count in `copies`, and its smallest id in `first_id`.
    """
    edges = links.select(col("node").alias("src"), col("root").alias("dst"))
    components = connected_components(edges, keep=store).select("node", "component")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = groups.join(components, "node", "left").join(link_counts, "node", "left")
    labelled = labelled.withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": coalesce("links", lit(0)) + col("copies") - 1,
        }
    )
    labelled = store(labelled, "classes")
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(labelled, component_ids, ["component"])
