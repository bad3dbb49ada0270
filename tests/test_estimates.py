"""Tests for sketches, sampling and clustering against exact reference values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from roadlake.operators.layers import raw_to_silver
from roadlake.reports import queries
from roadlake.reports.estimates import estimate_distinct, stratified_sample
from roadlake.spatial.bases import place_bases
from roadlake.spatial.queries import rescue_base_placement
from tests.compare import select, sorted_rows
from tests.samples import record, create_silver_df


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_handle_empty_input_and_equivalent_zeros(spark):
    assert sorted_rows(estimate_distinct(create_silver_df(spark, []))) == [
        ("total", None, 0, 0, 0, 0)
    ]
    records = [record(id="NA", latitude=text) for text in ("0", "-0", "0,0", "NA")]
    total, _ = sorted_rows(estimate_distinct(create_silver_df(spark, records)))
    assert total == ("total", None, 4, 0, 1, 1)


def test_approx_km_quartiles_are_within_rank_tolerance(spark, folder):
    markers_by_road = defaultdict(list)
    for state, highway, marker in select("SELECT uf, br, marker FROM on_roads", folder):
        markers_by_road[state, highway].append(marker)
    result = sorted_rows(queries.approx_km_quantiles(spark, folder))
    assert [row[:2] for row in result] == sorted(markers_by_road)
    for state, highway, accident_count, *quartiles in result:
        markers = np.array(markers_by_road[state, highway])
        assert accident_count == len(markers) and quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in markers
            assert (markers < quartile).sum() <= (
                probability + 0.002
            ) * accident_count + 1
            assert (markers <= quartile).sum() >= (
                probability - 0.002
            ) * accident_count - 1


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    ids = [0] * 30 + list(range(1, 61))
    records = [
        record(id=accident_id, uf=f"S{state}")
        for state in range(150)
        for accident_id in ids
    ]
    sample_df = stratified_sample(create_silver_df(spark, records)).filter("id = 0")
    counts_by_state = Counter(row.uf for row in sample_df.collect())
    # Sampling 20 of 90 rows, 30 of them duplicates, gives a mean of 6.67 duplicates (stddev 1.87).
    assert sum(counts_by_state.values()) / 150 == pytest.approx(6.67, abs=0.6)
    assert np.std(list(counts_by_state.values())) == pytest.approx(1.87, abs=0.5)


@pytest.mark.parametrize("latitudes", [["-23,5"], ["-34", "-23,5", "-23,500001", "6"]])
def test_small_input_gets_one_base_per_valid_position(spark, latitudes):
    records = [record(latitude=text) for text in [*latitudes, "6,01", "NA"]] * 3
    assert sorted_rows(
        place_bases(create_silver_df(spark, records)).drop("base_no")
    ) == sorted((float(text.replace(",", ".")), -46.25, 3, 0.0) for text in latitudes)
