"""Tests for the skew-handling operators against brute-force reference implementations."""

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roadlake.operators import quantiles
from roadlake.operators import proximity
from roadlake.operators.components import connected_components
from roadlake.operators.nearest import find_nearest_neighbours
from roadlake.operators.ordering import add_sequence_columns
from roadlake.operators.proximity import ProximityCriteria, build_proximity_edges
from roadlake.operators.quantiles import Quantile, exact_quantiles
from roadlake.workspace import materialize
from tests.compare import sorted_rows

# (latitude, longitude) of a typical location and two edge cases: the antimeridian and a pole.
CENTER_COORDINATES = [(-23.5, -46.25), (10.0, 180.0), (89.999, 0.0)]


def materialize_table(spark, pdf: pd.DataFrame):
    df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    return materialize(df.repartition(8), "test")


def generate_positions(rng, count: int, degrees: float) -> pd.DataFrame:
    """Generate `count` positions per center, with about half concentrated in 1% of the area."""
    clusters = []
    for latitude, longitude in CENTER_COORDINATES:
        stddev = degrees * rng.choice([1, 0.1], count)
        latitudes = np.minimum(rng.normal(latitude, stddev), 90).round(5)
        longitudes = rng.normal(
            longitude, stddev / math.cos(math.radians(latitude))
        ).round(5)
        longitudes = (longitudes + 180) % 360 - 180
        clusters.append(pd.DataFrame({"latitude": latitudes, "longitude": longitudes}))
    return pd.concat(clusters, ignore_index=True)


def haversine_distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    lat_a, lon_a = (a[name].to_numpy()[:, None] for name in ("latitude", "longitude"))
    lat_b, lon_b = (b[name].to_numpy()[None, :] for name in ("latitude", "longitude"))
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) / 2) ** 2 for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    hav_angle = (
        hav_lat + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * hav_lon
    )
    return 2 * 6371 * np.arcsin(np.sqrt(hav_angle))


def find_connected_components(edges) -> list[tuple]:
    members = {}
    for src, dst in edges:
        if src != dst and members.setdefault(src, {src}) is not members.setdefault(
            dst, {dst}
        ):
            smaller, larger = sorted((members[src], members[dst]), key=len)
            larger |= smaller
            members |= dict.fromkeys(smaller, larger)
    return sorted(
        (node, min(component), len(component)) for node, component in members.items()
    )


def test_quantiles_of_large_and_small_groups_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {
        "needs two passes": rng.lognormal(0, 5, 400_000),
        "crowded": np.append(rng.normal(-23.5, 1e-9, 30_000), [-1e9, 1e9]),
        "few values": rng.integers(0, 3, 20_000).astype(float),
        "split at the median": np.repeat([1.0, 2.0], 5_000),
        "half equal": np.append(np.zeros(10_001), rng.random(10_000)),
        "just too large": rng.random(2_001),
        "mostly null": np.append(np.full(5_000, np.nan), [1.0, 2.0, 7.0, 9.0]),
        "pair": np.array([1.0, 4.0]),
        None: rng.random(3_000),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    specs = [Quantile(f"q{index}", "value", p) for index, p in enumerate(probabilities)]
    result = sorted_rows(
        exact_quantiles(materialize_table(spark, pdf), ["key"], specs, max_values=2_000)
    )
    assert len(result) == len(groups)
    for key, *actual in result:
        assert actual == pytest.approx(
            np.nanquantile(groups[key], probabilities), rel=1e-12
        ), key


def test_quantile_bounds_are_narrowed_to_max_values_before_exact_step(
    spark, monkeypatch
):
    bounds_dfs = []

    def materialize_spy(df, purpose):
        bounds_dfs.append(materialize(df, purpose))
        return bounds_dfs[-1]

    monkeypatch.setattr(quantiles, "materialize", materialize_spy)
    df = spark.range(200_000).selectExpr("0 AS key", "double(id) AS value")
    median = Quantile("median", "value", 0.5)
    assert (
        exact_quantiles(df, ["key"], [median], max_values=2_000).first().median
        == 99_999.5
    )
    bounds = bounds_dfs[-1].first()
    assert bounds[median.high] - bounds[median.low] <= 2_000


def test_sequence_columns_are_continuous_across_partitions(spark, many_tasks):
    rng = np.random.default_rng(2)
    keys = rng.choice([5] * 40 + list(range(20)), 3_000)
    pdf = pd.DataFrame({"key": keys, "order": rng.permutation(3_000) ** 3})
    expected = []
    for key, group in pdf.groupby("key"):
        values = [None, *sorted(group["order"]), None]
        for n in range(1, len(group) + 1):
            expected.append((key, values[n], n, values[n - 1], values[n + 1]))
    assert (
        sorted_rows(add_sequence_columns(materialize_table(spark, pdf), "key", "order"))
        == expected
    )


def test_connected_components_of_chains_stars_and_cliques_across_batches(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = np.random.default_rng(3)
    edges = [
        *itertools.pairwise(range(600)),
        *itertools.pairwise(rng.permutation(range(1_000, 1_600)).tolist()),
        *((leaf, 2_999) for leaf in range(2_000, 2_300)),
        *itertools.product(range(-10, -5), repeat=2),
        (7_000, 7_000),
    ]
    edges_df = materialize_table(spark, pd.DataFrame(edges, columns=["src", "dst"]))
    for batch_size in (40, 10_000):
        assert sorted_rows(
            connected_components(edges_df, batch_size)
        ) == find_connected_components(edges)


def test_nearest_neighbours_handle_dense_clusters_antimeridian_and_pole(spark):
    rng = np.random.default_rng(4)
    sites = generate_positions(rng, 400, 0.004)
    sites = pd.concat([sites, sites[::10]], ignore_index=True)
    query_points = pd.concat(
        [generate_positions(rng, 60, 0.02), sites[::50]], ignore_index=True
    )
    sites = sites.assign(
        key=rng.integers(0, 2, len(sites)), label=rng.integers(0, 50, len(sites))
    )
    query_points = query_points.assign(
        key=rng.integers(0, 2, len(query_points))
    ).drop_duplicates()

    actual = find_nearest_neighbours(
        materialize_table(spark, query_points),
        materialize_table(spark, sites),
        ["key"],
        "label",
        1.0,
        3,
    )
    actual = {row[:3]: row[3:] for row in sorted_rows(actual)}
    expected = {}
    for point, distances in zip(
        query_points.itertuples(), haversine_distances(query_points, sites)
    ):
        is_candidate = (sites["key"] == point.key) & (distances <= 1)
        if is_candidate.any():
            distance, label = min(
                zip(distances[is_candidate], sites["label"][is_candidate])
            )
            expected[point.key, point.latitude, point.longitude] = (
                label,
                pytest.approx(distance),
            )
    assert 0 < len(expected) < len(query_points)
    assert actual == expected


@pytest.mark.parametrize(
    ("degrees", "seconds", "leaf_size"), [(0.015, 1_800, 1), (0.004, 90_000, 8)]
)
def test_proximity_edges_match_brute_force_components(
    spark, degrees, seconds, leaf_size
):
    rng = np.random.default_rng(5)
    events = generate_positions(rng, 500, degrees)
    events = events.assign(
        key=rng.integers(0, 2, len(events)),
        id=rng.integers(0, 20_000, len(events)),
        second=rng.integers(-seconds, seconds, len(events)) // 100 * 100,
    )
    keys, timestamps, ids = (
        events[name].to_numpy() for name in ("key", "second", "id")
    )
    is_candidate = (keys[:, None] == keys) & (
        abs(timestamps[:, None] - timestamps) <= 600
    )
    pairs = np.argwhere(is_candidate & (haversine_distances(events, events) <= 0.3))

    edges_df = build_proximity_edges(
        materialize_table(spark, events),
        ProximityCriteria(["key"], 600, 0.3),
        leaf_size,
    )
    expected = find_connected_components(ids[pairs].tolist())
    assert len({component for _, component, _ in expected}) > 20
    assert find_connected_components(sorted_rows(edges_df)) == expected


def test_events_close_in_time_but_not_in_space_are_pruned(spark):
    ids = np.arange(4_000)
    sparse_events = pd.DataFrame(
        {"id": ids, "second": ids % 1_300, "latitude": ids / 100 - 30}
    )
    sparse_events = sparse_events.assign(key=0, longitude=-46.25)
    neighbours = (
        sparse_events[::40]
        .eval("id = id + 4000")
        .eval("latitude = latitude + 0.002697")
    )
    neighbours["second"] += np.resize([600, -600, 0], len(neighbours))
    row_counts = []

    def materialize_spy(df, purpose):
        df = materialize(df, purpose)
        row_counts.append(df.count())
        return df

    events_df = materialize_table(spark, pd.concat([sparse_events, neighbours]))
    edges_df = proximity._build_edges(
        events_df, ProximityCriteria(["key"], 600, 0.3), 8, materialize_spy
    )
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == {
        (n, n + 4_000) for n in ids[::40]
    }
    assert max(row_counts) == 2 * len(neighbours)


def test_dense_clusters_produce_few_edges_per_event(spark):
    rng = np.random.default_rng(6)
    events = generate_positions(rng, 5_000, 0.0005).assign(
        key=0, id=np.arange(15_000), second=0
    )
    edges_df = build_proximity_edges(
        materialize_table(spark, events), ProximityCriteria(["key"], 600, 0.3)
    )
    assert edges_df.count() < 2 * len(events)
