"""Tests for value recovery and source drift detection, using records with injected errors.

All malformed values are synthetic.
"""

from datetime import date, timedelta

import pytest

from roadlake.operators.layers import to_complete_bronze, raw_to_silver, to_bronze
from roadlake.quality.recovery import find_month_first_dates, recover_values
from roadlake.quality.stability import find_longest_gaps, compute_yearly_drift
from roadlake.spatial.towns import repair_coordinates
from tests.compare import assert_same_table, sorted_rows
from tests.samples import create_df, record, create_silver_df


def test_recovered_records_match_clean_records_in_silver(spark):
    clean_record = record(km="1020.5")
    malformed = [
        {"data_inversa": "2023-03-05"},
        {"data_inversa": " 5/3/2023", "horario": "8:5"},
        {"br": "BR-116", "pessoas": "2,0"},
        {"km": "km 1.020,5"},
        {"km": "1020,5"},
    ]
    recovered = recover_values(
        create_df(spark, [clean_record | fields for fields in malformed])
    )
    assert [row.recovered_columns for row in recovered.collect()] == list(
        map(",".join, malformed)
    )
    for km_decimal_comma in (False, True):
        assert_same_table(
            raw_to_silver(recovered.drop("recovered_columns"), km_decimal_comma),
            raw_to_silver(
                create_df(spark, [clean_record] * len(malformed)), km_decimal_comma
            ),
        )


def test_valid_and_ambiguous_values_are_unchanged(spark):
    invalid = record(
        data_inversa="31/2/2023", horario="24:00", br="BR", km="km", mortos="1,5"
    )
    raw_df = create_df(
        spark, [record(km="1.020"), invalid, record(horario=None, br="")]
    )
    recovered = recover_values(raw_df)
    assert recovered.filter("recovered_columns IS NOT NULL").isEmpty()
    assert_same_table(recovered.drop("recovered_columns"), raw_df)


def test_distinguishes_month_first_date_from_late_report(spark):
    records = [record(id=i, data_inversa="02/09/2023") for i in range(20)]
    records += [record(id=20, data_inversa="09/03/2023")]
    records += [record(id=21, data_inversa="10/05/2023")] * 50
    assert sorted_rows(find_month_first_dates(create_silver_df(spark, records))) == [
        (20, "SP", date(2023, 3, 9), date(2023, 9, 2), date(2023, 9, 3))
    ]


def test_repairs_coordinate_signs_separators_and_swapped_axes(spark):
    repairable = [
        ("23,51", "-46,2"),
        ("-2351", "-46.2"),
        ("-23.5,1", "462"),
        ("-46,2", "23,51"),
    ]
    unrepairable = [("0", "0"), ("NA", "-46,2"), ("-13,51", "-46,2")]
    records = [record(id=99)] * 9 + [
        record(id=i, latitude=latitude, longitude=longitude)
        for i, (latitude, longitude) in enumerate(repairable + unrepairable)
    ]
    repaired_df = repair_coordinates(to_complete_bronze(create_df(spark, records)))
    assert sorted_rows(
        repaired_df.select("id", "latitude", "longitude", "swapped")
    ) == [(i, -23.51, -46.2, i == 3) for i in range(4)]


def test_renamed_category_is_reported_as_drift(spark):
    weather_by_year = {2020: "aaab", 2021: "aaab", 2022: "cccb", 2024: "dddd"}
    records = [
        record(data_inversa=f"01/01/{year}", condicao_tempo=value)
        for year, values in weather_by_year.items()
        for value in values
    ]
    assert sorted_rows(
        compute_yearly_drift(create_silver_df(spark, records), ["condicao_tempo"])
    ) == [
        ("condicao_tempo", 2021, 0.0, 0, 0, "a", 0.0),
        ("condicao_tempo", 2022, 0.75, 1, 1, "a", -0.75),
    ]


def test_missing_month_is_flagged_only_for_high_volume_states(spark):
    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(365)]
    records = [record(data_inversa=f"{day:%d/%m/%Y}") for day in days if day.month != 6]
    records += [record(data_inversa=f"{day:%d/%m/%Y}", uf="AC") for day in days[::100]]
    assert sorted_rows(find_longest_gaps(to_bronze(create_df(spark, records)))) == [
        ("AC", 2023, date(2023, 1, 2), 99, pytest.approx(4 / 365 * 99), False),
        ("SP", 2023, date(2023, 6, 1), 30, pytest.approx(335 / 365 * 30), True),
    ]


def test_detects_leading_trailing_and_cross_year_gaps(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(730)]
    dates = {
        "BA": [
            day for day in days if not date(2022, 11, 1) <= day <= date(2023, 2, 28)
        ],
        "MG": [day for day in days if day < date(2022, 7, 1)],
        "SP": [date(1970, 1, 1), *days[40:]],
    }
    records = [
        record(uf=uf, data_inversa=f"{day:%d/%m/%Y}")
        for uf in dates
        for day in dates[uf]
    ]
    gaps_df = find_longest_gaps(to_bronze(create_df(spark, records)))
    assert sorted_rows(gaps_df.drop("expected_rows")) == [
        ("BA", 2022, date(2022, 11, 1), 61, True),
        ("BA", 2023, date(2023, 1, 1), 59, True),
        ("MG", 2022, date(2022, 7, 1), 184, True),
        ("MG", 2023, date(2023, 1, 1), 365, True),
        ("SP", 2022, date(2022, 1, 1), 40, True),
    ]
