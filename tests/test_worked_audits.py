"""Tests for audits, jobs and spatial queries on small synthetic inputs with hand-computed results."""

import math
from datetime import datetime

import pytest

from roadlake.catalog import discover_queries
from roadlake.schema import STANDARD_FIELDS
from tests.compare import sorted_rows, utc
from tests.samples import HEADER, delete, line, record, upsert, write_tables

KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def result(spark, tmp_path):
    def run_query(
        query_name: str, records: list[dict], *columns: str, **tables
    ) -> list[tuple]:
        input_dir = write_tables(tmp_path, accidents_raw=records, **tables)
        df = discover_queries()[query_name](spark, input_dir)
        return sorted_rows(df.select(*columns or df.columns))

    return run_query


def build_line_records(lines_by_file: dict[int, list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_column_profile_distinguishes_missing_blank_and_placeholder_values(result):
    records = [
        record(uf=uf, km="") for uf in (None, "", "NA", "  ", "\t", "🚧🚧🚧", *"bbaa")
    ]
    profile = {
        column: tuple(stats) for column, *stats in result("column_profile", records)
    }
    assert set(profile) == set(STANDARD_FIELDS)
    assert profile["uf"] == (10, 2, 1, 1, 6, 3, "a", 2)
    assert profile["km"] == (10, 10, 0, 0, 0, None, None, 0)


def test_standard_spelling_is_most_frequent_with_lexicographic_tiebreak(result):
    towns = ["São Luís", "São Luís", " SAO \t LUIS", "São Luis", "itu", "Itu"]
    columns = ("column_name", "spelling", "accidents", "folded", "standard_spelling")
    actual = result(
        "spelling_variants", [record(municipio=town) for town in towns], *columns
    )
    assert [row[1:] for row in actual if row[0] == "municipio"] == [
        (" SAO \t LUIS", 1, "sao luis", "São Luís"),
        ("Itu", 1, "itu", "Itu"),
        ("São Luis", 1, "sao luis", "São Luís"),
        ("São Luís", 2, "sao luis", "São Luís"),
        ("itu", 1, "itu", "Itu"),
    ]


def test_deduplication_ranks_by_deaths_then_injuries_with_nulls_last(result):
    versions = [
        (1, "NA", 9),
        (1, 0, "NA"),
        (" 1", 0, 2),
        (2, 1, 0),
        (2, 0, 5),
        ("NA", 7, 7),
    ]
    records = [
        record(id=n, mortos=deaths, feridos=injuries)
        for n, deaths, injuries in versions
    ]
    actual = result(
        "one_row_per_accident", records, "id", "mortos", "feridos", "source_rows"
    )
    assert actual == [(1, 0, 2, 3), (2, 1, 0, 2)]


def test_history_is_ordered_by_update_id_not_arrival_time(result):
    feed = [upsert(1, "2024-02-01T00:00:00"), *[upsert(3, km=1, relato="")] * 2]
    feed += [upsert(4, id="1.0", km=1, relato=None), delete(5, "2"), upsert(6, id="NA")]
    columns = (
        "update_id",
        "id",
        "version_no",
        "next_update_id",
        "is_current",
        "changed_columns",
    )
    assert result("accident_history", [], *columns, accident_updates=feed) == [
        (1, 1, 1, 3, False, None),
        (3, 1, 2, 4, False, "km,relato"),
        (4, 1, 3, None, True, None),
        (5, 2, 1, None, False, None),
    ]


def test_one_week_reporting_delay_threshold_is_exclusive(result):
    # All accidents occurred on 5 March at 08:05, so first-report delays are -1, 168 and 178 hours.
    arrivals = [(1, "20T08"), (2, "05T07"), (3, "30T08"), (3, "12T08"), (4, "12T18")]
    feed = [
        upsert(n, f"2023-03-{day_hour}:05:00", id=key)
        for n, (key, day_hour) in enumerate(arrivals)
    ]
    actual = result("reporting_delay", [record(id=1, uf=None)], accident_updates=feed)
    assert actual == [("SP", 3, 1, 168.0, pytest.approx(176.0))]


def test_schema_drift_tracks_columns_regardless_of_case_and_position(result):
    lines_by_file = {
        1: ["id;via", "1;", "2;NA"],
        2: ["VIA;Id", " ;", " "],
        3: ["id"],
        4: [],
        9: ["x"],
    }
    files = [
        {"file_id": n, "arrived_at": utc(f"2024-01-0{n}T00:00:00")} for n in range(1, 5)
    ]
    line_records = build_line_records(lines_by_file)
    assert result(
        "landing_schema_drift", [], landing_files=files, landing_lines=line_records
    ) == [
        ("id", True, 3, datetime(2024, 1, 1), datetime(2024, 1, 3), 2, 3, 2),
        ("via", False, 2, datetime(2024, 1, 1), datetime(2024, 1, 2), 2, 3, 2),
    ]


def test_rejected_redelivery_does_not_fall_back_to_superseded_file(result):
    arrival = {"arrived_at": utc("2024-01-01T00:00:00")}
    files = [
        arrival | {"file_id": n, "file_name": name} for n, name in enumerate("aabb", 1)
    ]
    line1, line2, line3, line4, line5 = (line(record(id=n)) for n in range(1, 6))
    lines_by_file = {
        1: [HEADER, line1],
        2: ["id", "9"],
        3: [HEADER, line2],
        5: [HEADER, line5],
    }
    lines_by_file[4] = [
        f"{HEADER.upper()};via",
        f"{line3};x",
        f"{line3};x",
        f"{line4};",
    ]
    tables = {
        "landing_files": files,
        "landing_lines": build_line_records(lines_by_file),
    }
    assert result("landing_folder_load", [], "file_id", "id", **tables) == [(4, 3)] * 2


def test_quarantine_distinguishes_missing_and_malformed_dates(result):
    records = [
        record(id=1, data_inversa="", uf=None),
        record(id=2, km="NA", horario=" "),
    ]
    records += [record(id=3, data_inversa="5/3/2023")] * 2
    actual = result(
        "quarantine_incomplete_rows", records, "id", "missing_columns", "bad_date"
    )
    assert actual == [("1", "data_inversa,uf", False), *[("3", None, True)] * 2]


def test_fatality_quantiles_are_interpolated_over_fatal_accidents_only(result):
    records = [record(pessoas=4, mortos=deaths) for deaths in (0, 1, 2, 4, 6)]
    (actual,) = result(
        "fatality_percentage_quantiles", records + [record(pessoas=0, mortos=1)]
    )
    assert actual == pytest.approx(("Batida", 4, 2, 43.75, 75.0, 112.5, 135.0))


def test_daytime_includes_6am_and_excludes_6pm(result):
    deaths_by_time = {
        "05:59:59": 1,
        "06:00:00": 0,
        "17:59:59": 0,
        "18:00:00": 0,
        "24:00:00": 1,
    }
    records = [
        record(horario=time, mortos=deaths) for time, deaths in deaths_by_time.items()
    ]
    actual = result("fatal_factor_combinations", records)
    assert len(actual) == 7 + 8 * 2 and actual[:3] == [
        (None, None, None, "day", 1, 2, 0, 0.0, 0.0),
        (None, None, None, "night", 1, 2, 1, 0.5, 2.0),
        (None, None, "Chuva", None, 1, 4, 1, 0.25, 1.0),
    ]


def test_grid_cells_round_down_and_exclude_invalid_coordinates(result):
    points = [(-0.125, 0, 2), (-0.25, 0.5, "NA"), (0, 0, 1), (90.5, 1, 1)]
    records = [
        record(latitude=y, longitude=x, mortos=deaths) for y, x, deaths in points
    ]
    assert result("map_grid_density", records) == [
        (1, -1, 0, 2, 2),
        (10, -3, 5, 1, 0),
        (10, -2, 0, 1, 2),
        (100, -25, 50, 1, 0),
        (100, -13, 0, 1, 2),
    ]


def test_hotspots_include_cells_at_twice_the_mean_and_connect_diagonally(result):
    # Three cells with four accidents each and six cells with one give a mean of two.
    cells = [(1, 2), (2, 1), (4, 1)] * 4 + [(3, x) for x in range(6)]
    records = [record(latitude=f"0.0{y}5", longitude=f"0.0{x}5") for y, x in cells]
    expected = [(1, 2, 4, 1, 2, 2, 8), (2, 1, 4, 1, 2, 2, 8), (4, 1, 4, 4, 1, 1, 4)]
    assert result("hotspot_zones", records) == expected


def test_town_center_requires_three_valid_points_and_includes_outliers(result):
    records = [
        record(id=n, latitude=y, longitude=5)
        for n, y in enumerate((10, 10, 10.5, 12.25))
    ]
    records += [record(municipio="Itu", latitude=y, longitude=0) for y in (10, -10, 0)]
    (actual,) = result(
        "misplaced_coordinates", records, "id", "town_latitude", "distance_km"
    )
    assert actual == pytest.approx((3, 10.25, 2 * KM_PER_DEGREE))


def test_coordinates_are_imputed_within_five_km_posts_preferring_lower_post_on_ties(
    result,
):
    records = [record(km=km, latitude=y) for km, y in ((10, 1), ("10,9", 2), (20, 7))]
    records += [record(id=km, km=km, latitude="NA") for km in (4, 5, 15, 16)]
    actual = result(
        "fill_missing_coordinates", records, "id", "source_post", "latitude"
    )
    assert actual == [(4, None, None), (5, 10, 1.5), (15, 10, 1.5), (16, 20, 7.0)]


def test_highway_is_imputed_from_nearest_match_in_same_state_within_one_km(result):
    records = [
        record(br=br, uf=uf, latitude=0) for br, uf in ((9, "SP"), (7, "SP"), (1, "BA"))
    ]
    distances_m = (0, 999, 1_001)
    records += [
        record(id=m, br="NA", latitude=m / 1000 / KM_PER_DEGREE) for m in distances_m
    ]
    actual = result(
        "fill_missing_highway", records, "id", "suggested_br", "distance_km"
    )
    assert actual == [(0, 7, 0.0), (999, 7, pytest.approx(0.999)), (1_001, None, None)]
