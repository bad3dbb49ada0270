"""Boundary tests for reports and audits on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from roadlake.catalog import discover_queries
from tests.compare import sorted_rows
from tests.samples import record, write_tables


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name: str, records: list[dict], *columns: str) -> list[tuple]:
        df = discover_queries()[query_name](
            spark, write_tables(tmp_path, accidents_raw=records)
        )
        return sorted_rows(df.select(*columns or df.columns))

    return run_query


def at(offset_seconds: int) -> dict:
    timestamp = datetime(2022, 12, 31, 23, 30) + timedelta(seconds=offset_seconds)
    return {"data_inversa": f"{timestamp:%d/%m/%Y}", "horario": f"{timestamp:%H:%M:%S}"}


def test_daily_spike_threshold_is_exclusive(result):
    # Two accidents every other day give mean 1 and standard deviation 1, so the threshold is 4.
    days = [f"{day:02}/03/2023" for day in range(1, 29, 2)] * 2 + ["29/03/2023"] * 4
    records = [record(uf=uf, data_inversa=day) for uf in ("BA", "SP") for day in days]
    records += [record(data_inversa="29/03/2023"), *[record(uf="AC")] * 9]
    assert result("daily_spikes", records) == [("SP", date(2023, 3, 29), 5, 1.0, 1.0)]


def test_primary_accident_is_within_one_hour_and_one_km_post(result):
    records = [record(id=2, km=10, **at(0)), record(id=1, km="11,9", **at(0))] * 2
    records += [record(id=3, km=11, **at(3_600)), record(id=4, km=12, **at(3_601))]
    records += [record(id=5, km=14, **at(3_602)), record(id=5, km=14, **at(3_603))]
    columns = ("id", "earlier_accidents", "primary_id", "gap_seconds")
    assert result("secondary_accidents", records, *columns) == [
        (3, 2, 1, 3_600),
        (4, 1, 3, 1),
    ]


def test_lookback_window_spans_30_days_and_excludes_current_timestamp(result):
    lookback = 30 * 86_400
    records = [record(id=1, mortos=1, **at(0)), record(id=2, **at(0))]
    records += [
        record(id=3, mortos=1, **at(lookback)),
        record(id=4, **at(lookback + 1)),
    ]
    records += [record(id=5, br=1, **at(lookback))]
    actual = result(
        "time_since_last_fatal", records, "id", "seconds_since_fatal", "accidents_30d"
    )
    assert actual == [
        (1, None, 0),
        (2, None, 0),
        (3, lookback, 2),
        (4, 1, 1),
        (5, None, 0),
    ]


def test_black_spot_ties_are_broken_by_deaths_then_lowest_highway_and_km(result):
    # Highway 2 segments at km 0, 4 and 8 tie. Km 4 is not a peak but still suppresses km 8.
    records = [record(br=2, km=km) for km in (0, 4, 8, 12)] + [record(br=1, km=50)] * 2
    records += [
        record(br=3, km=7),
        record(br=3, km="11,9", mortos=1),
        record(br=3, km=16),
    ]
    assert result("black_spot_stretches", records) == [
        ("SP", 1, 3, 7, 2, 1),
        ("SP", 2, 1, 50, 2, 0),
        ("SP", 3, 2, 0, 2, 0),
        ("SP", 4, 3, 16, 1, 0),
    ]


def test_worst_accidents_include_ties_at_rank_five(result):
    casualties = [(9, 0), (8, 1), (8, 1), (8, "NA"), (2, 0), (2, 0), (1, 9), (0, 50)]
    records = [
        record(id=n, mortos=deaths, feridos=injuries)
        for n, (deaths, injuries) in enumerate(casualties)
    ]
    ranks = result("worst_accidents_per_state", records * 2, "id", "place")
    assert ranks == list(enumerate([1, 2, 2, 4, 5, 5]))


def test_previous_rank_can_be_outside_top_ten(result):
    records = [record(br=br, data_inversa="01/01/2022") for br in range(1, 13)]
    records += [
        record(br=12, mortos=1),
        record(br=1),
        *[record(br=99, mortos="NA")] * 2,
    ]
    actual = result(
        "deadliest_highways", records, "ano", "place", "br", "deaths", "previous_place"
    )
    assert actual[:10] == [(2022, rank, rank, 0, None) for rank in range(1, 11)]
    assert actual[10:] == [
        (2023, 1, 12, 1, 12),
        (2023, 2, 99, 0, None),
        (2023, 3, 1, 0, 1),
    ]


DIRTY_RECORDS = [
    record(classificacao_acidente="NA", mortos=1, ilesos=1),
    record(classificacao_acidente="NA", tipo_acidente="", mortos=2),
    record(classificacao_acidente="na", km="1,5", feridos=1),
    record(data_inversa="31/02/2023", tipo_acidente=None),
    record(id=2, uf="BA", mortos=3, km="NA"),
]


def test_missing_types_and_placeholder_labels_are_counted_before_and_after_cleaning(
    result,
):
    assert result("count_matching", DIRTY_RECORDS) == [(5, 2, 2, 3, 0, 1, 0)]


def test_reconciliation_accounts_for_all_bronze_rows_and_deaths(result):
    assert result("layer_reconciliation", DIRTY_RECORDS) == [
        (None, "SP", 1, 0, 1, 0, 0, 0),
        (2023, "BA", 1, 1, 0, 0, 3, 0),
        (2023, "SP", 3, 2, 1, 1, 1, 2),
    ]


def test_severity_labels_and_people_counts_are_validated_against_casualties(result):
    assert result("severity_label_audit", DIRTY_RECORDS) == [
        ("NA", "Com Vitimas Fatais", 1, "repaired"),
        ("Sem Vítimas", "Com Vitimas Fatais", 1, "conflicts"),
        ("na", "Sem Vitimas", 1, "unknown"),
    ]
    assert result(
        "head_count_violations", DIRTY_RECORDS, "id", "check_name", "stated", "expected"
    ) == [
        (1, "injured_total", 1, 0),
        (2, "deaths_over_people", 3, 2),
        (2, "people_total", 2, 5),
    ]


def test_reports_conversion_losses_and_duplicate_ids(result):
    losses = result("conversion_loss_audit", DIRTY_RECORDS)
    assert len(losses) == 14
    assert [row for row in losses if row[3]] == [(2023, "km", 3, 2, 1, 1, "1,5")]
    records = [
        record(id=7),
        record(id=" 7"),
        record(id="7.0", uf=None, relato="x"),
        record(id=8),
    ]
    assert result("repeated_id_report", records + [record(id="NA")] * 2) == [
        (7, 3, 2, "uf,relato")
    ]


def test_totals_by_state_type_and_hour(result):
    assert result("state_year_rollup", DIRTY_RECORDS) == [
        ("state", None, "BA", 1, 1, 2, 3, 0, 150.0),
        ("state", None, "SP", 2, 1, 4, 1, 1, 25.0),
        ("total", None, None, 3, 2, 6, 4, 1, 4 / 6 * 100),
        ("year", 2023, None, 3, 2, 6, 4, 1, 4 / 6 * 100),
        ("year_state", 2023, "BA", 1, 1, 2, 3, 0, 150.0),
        ("year_state", 2023, "SP", 2, 1, 4, 1, 1, 25.0),
    ]
    assert result("severity_by_accident_type", DIRTY_RECORDS) == [
        (2023, "Batida", 3, 1, 0, 1, 1, 200 / 3)
    ]
    sunday_morning = [("BA", 7, 8, 1, 1, 3, 1.0), ("SP", 7, 8, 2, 1, 1, 1.0)]
    assert result("weekday_hour_profile", DIRTY_RECORDS) == sunday_morning


def test_monthly_trend_fills_missing_months_and_computes_year_over_year_change(result):
    records = [
        record(data_inversa=day, mortos=1) for day in ("01/03/2022", "01/04/2022")
    ] * 2
    actual = result("monthly_state_trend", [*records, *[record(mortos=2)] * 3])
    assert len(actual) == 24 and actual[13:16] == [
        ("SP", date(2023, 2, 1), 0, 0, 0, 0, None),
        ("SP", date(2023, 3, 1), 3, 6, 6, 2, 50.0),
        ("SP", date(2023, 4, 1), 0, 0, 6, 2, -100.0),
    ]
