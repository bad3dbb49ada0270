"""Find near-duplicate embeddings with collision-counting locality-sensitive hashing (LSH).

Vectors are sorted along many one-dimensional random projections, and each collides with those in a
window centred on it. Similar vectors collide in most projections, others in few. Pairs that reach
a collision count calibrated for the target recall are verified by exact cosine similarity.

A window covers a fixed fraction of the sorted vectors, so sorting the full dataset would take
quadratic work. Sorting therefore runs within cells: the buckets of several independent
random-hyperplane hash tables. Calibration accounts for pairs that share no cell in any table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from roadlake.functions.columns import as_column
from roadlake.llm import arrays
from roadlake.llm.linking import (
    Links,
    partition_into_tiles,
    assign_components,
    link_tiles,
    matrix_to_pairs,
)
from roadlake.operators.joins import join_lookup
from roadlake.workspace import Store, materialize, scratch_tables

# Window radius, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 1.5
_PAIRS_PER_BATCH = 2**18

# The two halves of the 128-bit hash used to identify exact duplicate vectors.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters: `tables` hash tables of `bits` sign bits each. Pairs in a cell are verified
    if they are within `radius` of each other in at least `min_collisions` of the `projections`.
    """

    threshold: float
    tables: int
    bits: int
    projections: int
    radius: float
    min_collisions: int


def calibrate(
    threshold: float, recall: float, projections: int, n_cells: float
) -> CollisionPlan:
    """Return a plan that finds a pair at exactly the cosine `threshold` with probability `recall`.

    The false negative budget is split evenly between bucketing and collision counting. More similar
    pairs have higher recall.
    """
    miss_rate = (1 - recall) / 2
    bits = math.ceil(math.log2(max(n_cells, 1)))
    p_separated = 1 - (1 - math.acos(threshold) / math.pi) ** bits
    tables = (
        math.ceil(math.log(miss_rate) / math.log(p_separated)) if p_separated else 1
    )

    p_collision = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
    binomial_pmf = [
        math.comb(projections, k)
        * p_collision**k
        * (1 - p_collision) ** (projections - k)
        for k in range(projections)
    ]
    min_collisions = int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right"))
    radius = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
    return CollisionPlan(threshold, tables, bits, projections, radius, min_collisions)


def link_embeddings(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    projections: int = 32,
    cell_rows: int = 2048,
    block_components: int = 2**19,
    tables_per_pass: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster vectors whose double-precision cosine similarity is at least `threshold`.

    Pairs below the threshold are never linked; every other pair is linked with probability at least
    `recall`, regardless of input size. Cells hold about `cell_rows` vectors, and oversized cells
    are compared in blocks of `block_components` values. Larger inputs need more hash tables, which
    are processed `tables_per_pass` at a time to bound shuffle disk usage on the executors.

    Returns one row per input row with its id, `n_links` to other rows, `component_id` (the smallest
    id in its connected component) and `kept` (true for the row with that id). Vectors that are
    null, empty or zero, or contain a null or non-finite value, are never linked, nor are pairs of
    different lengths. Rows with null or duplicate ids are treated like any others; `component_id`
    is null only if the component has no non-null id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, projections below 256"
        )
    if tables_per_pass < 1:
        raise ValueError("tables_per_pass must be positive")
    vectors = df.select(
        as_column(id_column).alias("id"), as_column(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    # xxhash64 skips null elements, so include the length in the hash.
    vectors = vectors.withColumns(
        {
            name: xxhash64(lit(name), size("vector"), "vector")
            for name in _DIGEST_COLUMNS
        }
    )
    plan = calibrate(threshold, recall, projections, vectors.count() / cell_rows)

    with scratch_tables() as store:
        unique_vectors = store(_deduplicate_vectors(vectors, plan, seed), "vectors")
        tables = range(plan.tables)
        passes = [
            tables[start : start + tables_per_pass]
            for start in tables[::tables_per_pass]
        ]
        links_by_pass = [
            _find_links(
                unique_vectors, plan, pass_tables, block_components, seed, store
            )
            for pass_tables in passes
        ]
        links = reduce(DataFrame.union, links_by_pass)

        labels = assign_components(
            unique_vectors.drop("vector", "length", "signs"), links, store
        )
        component_id = coalesce("component_id", "id")
        linked = join_lookup(
            vectors.drop("vector"), labels, _DIGEST_COLUMNS, "left"
        ).select(
            col("id").alias(id_column),
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize(linked, "embedding-links")


def _deduplicate_vectors(
    vectors: DataFrame, plan: CollisionPlan, seed: int
) -> DataFrame:
    """Return each distinct valid `vector` as bytes, with `length`, `copies` and per-table `signs`.

    Spark copies binary values whole, but would convert arrays element by element on every pass.
    """
    schema = "struct<vector: binary, length: int, signs: array<long>>"
    # Nondeterministic so that Spark does not re-evaluate the UDF for the filter on its result.
    pack_udf = arrow_udf(
        lambda batch: _pack_vectors(batch, plan, seed), schema
    ).asNondeterministic()
    unique_vectors = vectors.groupBy(_DIGEST_COLUMNS).agg(
        first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
    )
    return (
        unique_vectors.withColumn("vector", pack_udf("vector"))
        .select(*_DIGEST_COLUMNS, "copies", "first_id", "vector.*")
        .filter(col("length") > 0)
        .withColumn("node", monotonically_increasing_id())
    )


def _pack_vectors(vectors: pa.Array, plan: CollisionPlan, seed: int) -> pa.Array:
    """Return the bytes, length and sign hashes of each vector; invalid vectors get length 0."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(False)
    max_abs = arrays.reduce_runs(np.maximum, np.abs(values), sizes)
    lengths = np.where(np.isfinite(max_abs) & (max_abs > 0), sizes, 0)
    signs = np.zeros((len(vectors), plan.tables), np.int64)
    for length in arrays.distinct(lengths[lengths > 0]):
        mask = lengths == length
        signs[mask] = _compute_sign_hashes(
            _rescale_vectors(values[np.repeat(mask, sizes)], length), plan, seed
        )
    data = arrays.unflatten_bytes(
        values.view(np.uint8), arrays.sizes_to_offsets(sizes) * values.itemsize
    )
    columns = {
        "vector": data.cast(pa.binary()),
        "length": pa.array(lengths, pa.int32()),
        "signs": arrays.to_list_array(signs.ravel(), np.full(len(signs), plan.tables)),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_links(
    unique_vectors: DataFrame,
    plan: CollisionPlan,
    tables: range,
    block_components: int,
    seed: int,
    store: Store,
) -> DataFrame:
    """Find and materialize links for pairs whose first shared cell is in one of `tables`."""
    exploded_cells = posexplode(F.slice("signs", tables.start + 1, len(tables))).alias(
        "table", "cell"
    )
    cell_members = (
        unique_vectors.select("node", "copies", "vector", "length", exploded_cells)
        .withColumn("table", col("table") + tables.start)
        .withColumn("cell", xxhash64("table", "length").bitwiseXOR(col("cell")))
    )
    block_fraction = (col("length") + plan.projections) / block_components
    tiled = partition_into_tiles(cell_members, block_fraction, lit(True), store)
    return store(
        link_tiles(tiled, partial(_compare_vectors, plan=plan, seed=seed)), "links"
    )


def _rescale_vectors(values: np.ndarray, length: int) -> np.ndarray:
    """Reshape into vectors, scaled by powers of two so squaring does not overflow or underflow."""
    matrix = values.astype(np.float64).reshape(-1, length)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unpack_vectors(tile: pa.RecordBatch) -> np.ndarray:
    data = arrays.flatten_bytes(tile["vector"])[0]
    length = tile["length"][0].as_py()
    return _rescale_vectors(data.view(f"f{len(data) // (len(tile) * length)}"), length)


@lru_cache(maxsize=4)
def _random_projections(length: int, count: int, *seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(length, count))


def _compute_sign_hashes(
    matrix: np.ndarray, plan: CollisionPlan, seed: int
) -> np.ndarray:
    """Return each vector's cell id in each table: its projection signs packed into an integer."""
    sign_bits = (
        matrix @ _random_projections(matrix.shape[1], plan.tables * plan.bits, seed, 0)
        > 0
    )
    return sign_bits.reshape(len(matrix), plan.tables, plan.bits) @ (
        1 << np.arange(plan.bits)
    )


def _find_query_windows(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the target ranks and each query window's start rank and size, per projection."""
    rank_dtype = np.min_scalar_type(len(targets))
    for centres, values in zip(queries.T, targets.T):
        order = np.argsort(values)
        ranks = np.empty(len(order), rank_dtype)
        ranks[order] = np.arange(len(order))
        starts = np.searchsorted(values[order], centres - radius, "left")
        ends = np.searchsorted(values[order], centres + radius, "right")
        yield ranks, starts.astype(rank_dtype)[:, None], (ends - starts).astype(
            rank_dtype
        )[:, None]


def _compare_vectors(
    tile: pa.RecordBatch,
    queries: np.ndarray,
    targets: np.ndarray,
    plan: CollisionPlan,
    seed: int,
) -> Links:
    matrix = _unpack_vectors(tile)
    table = tile["table"][0].as_py()
    norms = np.linalg.norm(matrix, axis=1)
    projected = (
        matrix
        @ _random_projections(matrix.shape[1], plan.projections, seed, 1)
        / norms[:, None]
    )
    windows = list(
        _find_query_windows(projected[queries], projected[targets], plan.radius)
    )
    # When a block is compared with itself, only the upper triangle is needed.
    is_self_join = np.array_equal(queries, targets)

    for query_slice in arrays.slices(
        np.full(len(queries), len(targets)), _PAIRS_PER_BATCH
    ):
        target_slice = slice(query_slice.start if is_self_join else 0, None)
        collisions = np.zeros(
            (len(queries[query_slice]), len(targets[target_slice])), np.uint8
        )
        for ranks, starts, sizes in windows:
            # A rank before the window wraps around to a large unsigned number.
            collisions += (
                ranks[target_slice] - starts[query_slice] < sizes[query_slice]
            ).view(np.uint8)
        is_candidate = collisions >= plan.min_collisions
        is_candidate = np.triu(is_candidate, 1) if is_self_join else is_candidate

        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left, right = queries[query_slice][rows], targets[target_slice][columns]
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        is_match = is_candidate[np.ix_(rows, columns)] & (cosines >= plan.threshold)
        if not is_match.any():
            continue
        # To avoid duplicate links, emit a pair only for the first table where it shares a cell.
        prior_hashes = (
            _compute_sign_hashes(matrix[side], plan, seed).T[:table]
            for side in (left, right)
        )
        for left_hashes, right_hashes in zip(*prior_hashes):
            is_match &= left_hashes[:, None] != right_hashes
        pairs = matrix_to_pairs(is_match, left, right)
        yield np.hstack([pairs, pairs[::-1]]) if is_self_join else pairs
