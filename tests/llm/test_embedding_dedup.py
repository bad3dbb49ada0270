"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from roadlake.llm.embedding_dedup import calibrate, link_embeddings
from tests.llm.corpus import brute_force_components, table, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def generate_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each input vector, generate a random unit vector with the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force_when_dense_cluster_is_tiled(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(150, 16))
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(random_vectors[:1], 150, axis=0), 0.975
    )
    chain = [random_vectors[1:2]]
    for _ in range(20):
        chain.append(3 * generate_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [random_vectors, cluster, *chain, np.repeat(cluster[:2], 20, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    components = brute_force_components(
        ids, lambda left, right: is_similar[left, right]
    )
    input_df = table(spark, zip(ids, vectors.tolist()), SCHEMA)
    result_df = link_embeddings(
        input_df, recall=1 - 1e-7, cell_rows=100, block_components=3_000
    )
    assert sorted(result_df.collect()) == sorted(
        (i, *stats, i == stats[1]) for i, stats in zip(ids, components)
    )


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    above, below = rng.normal(size=(2, 2_000, 64))
    matches = generate_vectors_at_cosine(rng, above, 0.9501)
    near_misses = generate_vectors_at_cosine(rng, below, 0.9499)
    vectors = np.vstack([above, matches, below, near_misses])
    result_df = link_embeddings(
        table(spark, enumerate(vectors.tolist()), SCHEMA), cell_rows=500
    )
    link_counts = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (
        link_counts[:4_000].mean() >= 0.997
        and link_counts.max() == 1
        and not link_counts[4_000:].any()
    )


def test_each_pair_is_counted_once_regardless_of_tables_per_pass(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(100, 32))
    vectors = np.vstack([originals, generate_vectors_at_cosine(rng, originals, 0.97)])
    input_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    for tables_per_pass in (3, 100):
        result_df = link_embeddings(
            input_df, cell_rows=50, tables_per_pass=tables_per_pass
        )
        assert sorted(result_df.collect()) == [
            (n, 1, n % 100, n < 100) for n in range(200)
        ]


def test_calibration_adds_hash_tables_to_preserve_recall_with_more_cells():
    plans = [calibrate(0.95, 0.999, 32, cells) for cells in (1, 1e3, 1e6)]
    bit_match_probability = 1 - math.acos(0.95) / math.pi
    assert [plan.bits for plan in plans] == [0, 10, 20]
    for plan in plans:
        miss_probability = 1 - bit_match_probability**plan.bits
        assert (
            miss_probability**plan.tables
            <= 0.0005
            < miss_probability ** (plan.tables - 1)
        )
    assert {plan.min_collisions for plan in plans} == {20}


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200, 0.0]),
        (21, [1e200, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [2.0, 0.0]), (23, [0.0, 1.0]), (23, [0.0, 1.0]), (None, None)]
    result_df = link_embeddings(
        add_conflicting_columns(table(spark, rows, SCHEMA), "kept", "n_links", "cell")
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22, None]
    ]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert Counter(result_df.collect()) == Counter(expected + [(23, 1, 23, True)] * 2)


@pytest.mark.parametrize("kind", ["float", "int", "decimal(5, 2)"])
def test_handles_other_element_types_and_hash_collisions_from_null_elements(
    spark, kind
):
    vectors = [[9.0, 1.0], [9.0, 2.0], [1.0, 9.0], [9.0, None, 1.0], [9.0, 1.0, None]]
    input_df = table(spark, enumerate(vectors), SCHEMA)
    result_df = link_embeddings(
        input_df.withColumn("embedding", input_df.embedding.cast(f"array<{kind}>"))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (2, 3, 4)]
    assert sorted(result_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_only_input(spark, rows):
    assert link_embeddings(table(spark, rows, SCHEMA)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
