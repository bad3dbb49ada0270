"""An exact Jaccard self-join on word shingles, with prefix filtering under several global orders.

Two similar sets share a prefix shingle under every global order, so the prefix filters of
different orders can be intersected without false negatives.

The first order, by corpus frequency, generates the candidates. Each prefix shingle maps to a cell
(a candidate group) keyed by its leader, the smallest node with that shingle in its prefix. A cluster
of near-duplicates is therefore compared in a few cells instead of once per shingle. Within a cell,
a pair is verified only if it passes the size filter and its prefixes intersect under all orders.

An oversized cell is first compared block by block, with its leader replicated to each block. Only
members left unconnected to the leader then need to be compared with all the others.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from roadlake.functions.columns import as_column
from roadlake.llm import arrays
from roadlake.llm.linking import (
    Compare,
    Links,
    assign_block,
    required_block_count,
    partition_into_tiles,
    assign_components,
    link_tiles,
    matrix_to_pairs,
)
from roadlake.llm.shingle_sets import build_ordered_sets, prefix_lengths
from roadlake.operators.joins import join_lookup, never_broadcast
from roadlake.workspace import Store, materialize, scratch_tables

_SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_BATCH = 4096


def link_similar_texts(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    count_links: bool = False,
    block_rows: int = 512,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Shingles are compared by their 64-bit hashes.
    A task holds about `block_bytes` of text, or two blocks of `block_rows` sets, at a time.

    Returns each input row's id, `n_shingles`, and `component_id`, the smallest id in its connected
    component. `count_links` adds `n_links`, the number of other similar rows, at the cost of
    comparing all distinct members of a cluster pairwise. Texts that are null or have no words are
    never linked. Rows with null or duplicate ids are treated like any others; `component_id` is
    null only if every id in the component is null.
    """
    if not 0 < threshold <= 1 or min(shingle_words, orders) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, words and orders positive"
        )
    min_similarity = Fraction(threshold).limit_denominator()
    texts = documents.select(
        as_column(id_column).alias("id"),
        as_column(text_column).cast("string").alias("text"),
    )
    block_fraction = greatest(lit(1 / block_rows), col("size") / _SHINGLES_PER_BLOCK)
    compare = partial(
        _compare_sets, threshold=min_similarity, orders=orders, once=count_links
    )

    with scratch_tables() as store:
        sets = build_ordered_sets(
            texts, shingle_words, min_similarity, block_bytes, store
        )
        groups = store(_group_identical_sets(sets), "set-classes")
        members = _assign_cells(
            sets.join(groups.select("node", "copies"), "node"), min_similarity, store
        )
        if count_links:
            links = store(
                link_tiles(
                    partition_into_tiles(members, block_fraction, lit(True), store),
                    compare,
                ),
                "links",
            )
        else:
            links = _find_spanning_links(
                members.drop("cells"), block_fraction, compare, store
            )

        components = assign_components(groups, links, store)
        linked = join_lookup(sets.drop("node"), components, ["digest"], "left").select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            coalesce("component_id", "id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(
            linked if count_links else linked.drop("n_links"), "similar-texts"
        )


def drop_similar_texts(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id per `link_similar_texts` group.

    Null ids sort last. Rows with the same id and text are deduplicated even if they have no words.
    """
    key = arrays.unique_column_name(documents, "key")
    doc_id = as_column(id_column)
    key_fields = {
        "last": doc_id.isNull(),
        "id": doc_id,
        "text": xxhash64(as_column(text_column)),
    }
    keyed = documents.withColumn(
        key, struct(*(field.alias(name) for name, field in key_fields.items()))
    )
    groups = link_similar_texts(
        keyed, id_column=key, text_column=text_column, **options
    )
    duplicate_keys = (
        groups.filter(col(key) != col("component_id")).select(key).distinct()
    )
    deduplicated = keyed.dropDuplicates([key]).join(
        never_broadcast(duplicate_keys), key, "anti"
    )
    return deduplicated.drop(key)


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    linkable = sets.filter(size("prefix") > 0)
    return linkable.groupBy("digest").agg(
        F.min("node").alias("node"),
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )


def _assign_cells(
    distinct_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return one row per distinct set and `cell`, with all of the set's cells listed in `cells`."""
    # A set's first shingle in common with a similar set of equal or larger size is in this prefix.
    numerator = threshold.numerator
    denominator = threshold.denominator
    in_index_prefix = (col("shared") - col("at")) * (
        numerator + denominator
    ) >= 2 * numerator * col("size")
    shared_count = length("rarity").cast("long").alias("shared")
    postings = distinct_sets.select(
        "node", "size", shared_count, posexplode("prefix").alias("at", "key")
    )
    leaders = (
        postings.groupBy("key")
        .agg(
            F.min("node").alias("cell"),
            ((count("*") > 1) & bool_or(in_index_prefix)).alias("useful"),
        )
        .filter("useful")
    )
    assignments = join_lookup(postings.select("node", "key"), leaders, ["key"])
    cells = store(
        assignments.groupBy("node").agg(collect_set("cell").alias("cells")), "cells"
    )
    return distinct_sets.join(cells, "node").select(
        "node",
        "copies",
        "size",
        "shingles",
        "rarity",
        "cells",
        explode("cells").alias("cell"),
    )


def _find_spanning_links(
    members: DataFrame, block_fraction: Column, compare: Compare, store: Store
) -> DataFrame:
    """Return a subset of each cell's links that preserves its connected components."""
    block_counts = members.groupBy("cell").agg(
        required_block_count(block_fraction).alias("blocks")
    )
    oversized_cells = store(block_counts.filter(col("blocks") > 1), "crowded-cells")
    is_leader = col("node") == col("cell")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(is_leader, all_blocks).otherwise(array(assign_block("blocks")))
    tiled = (
        join_lookup(members, oversized_cells, ["cell"], "left")
        .fillna({"blocks": 1})
        .withColumn("tile", explode(blocks))
        .withColumns({"is_query": lit(True), "is_target": lit(True)})
    )
    block_links = store(link_tiles(tiled, compare), "links")
    if oversized_cells.isEmpty():
        return block_links

    leader_links = (
        block_links.filter(col("root") == col("cell"))
        .select("cell", "node", "root")
        .distinct()
    )
    candidates = join_lookup(members, oversized_cells, ["cell"], "semi")
    candidates = candidates.join(
        never_broadcast(leader_links), ["cell", "node"], "left"
    )
    is_unconnected = col("root").isNull() & ~is_leader
    return block_links.union(
        store(
            link_tiles(
                partition_into_tiles(candidates, block_fraction, is_unconnected, store),
                compare,
            ),
            "links",
        )
    )


def _count_overlaps(
    row_ids: np.ndarray, item_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the items shared by each sorted `left` row and each `right` row other than itself."""
    rows = np.union1d(left, right)
    is_selected = np.isin(row_ids, rows, kind="table")
    row_ids = np.searchsorted(rows, row_ids[is_selected])
    item_ids = item_ids[is_selected]
    is_shared = np.bincount(item_ids) > 1
    row_ids = row_ids[is_shared[item_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]]

    counts = np.zeros((len(left), len(right)), np.int64)
    left = np.searchsorted(rows, left)
    right = np.searchsorted(rows, right)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        in_batch = (column_ids >= start) & (column_ids < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(rows), column_ids[in_batch].max() - start + 1), np.float32
        )
        incidence[row_ids[in_batch], column_ids[in_batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def _compare_sets(
    tile: pa.RecordBatch,
    queries: np.ndarray,
    targets: np.ndarray,
    *,
    threshold: Fraction,
    orders: int,
    once: bool,
) -> Links:
    """Yield similar pairs. With `once`, a pair is emitted only in the first cell it shares."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = tile["size"].to_numpy()
    hashes, shingle_ids = np.unique_inverse(
        arrays.flatten_bytes(tile["shingles"])[0].view(np.uint64)
    )
    levels, offsets = arrays.flatten_bytes(tile["rarity"])
    rarity = np.zeros(len(hashes), np.uint8)
    rarity[shingle_ids] = levels
    row_ids = arrays.sizes_to_run_ids(np.diff(offsets))
    # Shingles unique to one set sort first in every order and are omitted.
    prefix_sizes = prefix_lengths(sizes, threshold) - (sizes - np.diff(offsets))
    prefix = arrays.concat_ranges(offsets[:-1], prefix_sizes)

    query_sizes = sizes[queries, None]
    target_sizes = sizes[targets]
    linked = (
        np.minimum(query_sizes, target_sizes) * denominator
        >= np.maximum(query_sizes, target_sizes) * numerator
    )
    linked &= queries[:, None] != targets
    if once:
        cells = tile["cells"].flatten().to_numpy()
        is_earlier = cells < tile["cell"][0].as_py()
        member_ids = tile["cells"].value_parent_indices().to_numpy()[is_earlier]
        linked &= (
            _count_overlaps(
                member_ids, np.unique_inverse(cells[is_earlier])[1], queries, targets
            )
            == 0
        )

    ranks = shingle_ids
    for order in range(orders):
        if order:
            # Frequencies are bucketed by factors of two; each order permutes within the buckets.
            rank = np.argsort(
                np.lexsort([arrays.mix64(hashes + np.uint64(order)), rarity])
            )
            ranks = np.sort(row_ids << 32 | rank[shingle_ids]) & 0xFFFFFFFF
        linked &= _count_overlaps(row_ids[prefix], ranks[prefix], queries, targets) > 0
        if not linked.any():
            return

    rows = np.flatnonzero(linked.any(axis=1))
    columns = np.flatnonzero(linked.any(axis=0))
    intersection = _count_overlaps(
        row_ids, shingle_ids, queries[rows], targets[columns]
    )
    union = query_sizes[rows] + target_sizes[columns] - intersection
    linked[np.ix_(rows, columns)] &= intersection * denominator >= union * numerator
    yield matrix_to_pairs(linked, queries, targets)
