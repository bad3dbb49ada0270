"""Tests for parsing raw string values."""

from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadlake.functions import parsing
from roadlake.functions.geo import distance_km
from roadlake.functions.text import fold_spelling
from tests.compare import sorted_rows


@pytest.fixture(params=[(True, "CORRECTED"), (False, "EXCEPTION"), (False, "LEGACY")])
def any_session(request, set_conf):
    ansi_enabled, parser_policy = request.param
    set_conf("spark.sql.ansi.enabled", ansi_enabled)
    set_conf("spark.sql.legacy.timeParserPolicy", parser_policy)


def assert_parses(spark, parser, valid: dict, invalid: list[str]):
    expected = valid | dict.fromkeys([*invalid, None])
    df = spark.createDataFrame(pa.table({"text": list(expected)})).repartition(1)
    assert dict(sorted_rows(df.select("text", parser("text")))) == expected


def test_integers_are_trimmed_and_truncated(spark, any_session):
    valid = {
        "7": 7,
        " 7\t": 7,
        "+7": 7,
        "007": 7,
        "2.7": 2,
        "-2.7": -2,
        "7.": 7,
        " 2.7 ": 2,
    }
    valid |= {".5": 0, "-.5": 0, "2147483647": 2**31 - 1, "-2147483648.9": -(2**31)}
    valid |= {"0.99999999999999999999": 0, "0" * 30 + "1": 1}
    invalid = [
        "",
        " ",
        "NA",
        "2,0",
        "1e1",
        "1.5e1",
        "1.2.3",
        "2147483648",
        "-",
        ".",
        "7 7",
    ]
    invalid += ["7 .5", "- 7", "7L", "0x1F", "٧", " 7"]
    assert_parses(spark, parsing.to_int, valid, invalid)


def test_floats_accept_decimal_comma_only_when_enabled(spark, any_session):
    valid = {"12.5": 12.5, " 7 ": 7.0, "-1": -1.0, "1e1": 10.0}
    invalid = ["1.020,5", "km 12", "NA", ""]
    assert_parses(spark, parsing.to_float, valid, [*invalid, "12,5"])
    comma_parser = partial(parsing.to_float, decimal_comma=True)
    assert_parses(spark, comma_parser, valid | {"12,5": 12.5}, invalid)


def test_coordinates_accept_decimal_comma_or_point(spark, any_session):
    valid = {"-23,5": -23.5, "-23.5": -23.5, "-235": -235.0}
    assert_parses(spark, parsing.parse_decimal_comma, valid, ["1.234,5", "1,2,3", "NA"])


def test_parse_date_requires_exact_format_and_valid_date(spark, any_session):
    valid = {"05/03/2023": date(2023, 3, 5), "29/02/2024": date(2024, 2, 29)}
    invalid = [
        "29/02/2023",
        "31/04/2023",
        "00/01/2023",
        "03/13/2023",
        "01/01/0000",
        "5/3/2023",
    ]
    invalid += [
        "2024-01-08",
        " 05/03/2023",
        "05/03/2023 ",
        "05/03/2023\n",
        "05/03/23",
        "NA",
    ]
    assert_parses(spark, parsing.parse_date, valid, invalid)


def test_parse_date_accepts_custom_format(spark):
    valid = {"2024-01-08": date(2024, 1, 8)}
    assert_parses(
        spark, partial(parsing.parse_date, fmt="yyyy-MM-dd"), valid, ["08/01/2024"]
    )


def test_timestamps_are_utc_even_in_session_timezone_dst_gap(spark, any_session):
    date_col = lit("2023-03-12").cast("date")
    valid = {
        "02:30:00": datetime(2023, 3, 12, 2, 30),
        "23:59:59": datetime(2023, 3, 12, 23, 59, 59),
    }
    invalid = [
        "8:05:00",
        "08:05",
        "24:00:00",
        "23:59:60",
        "25:61:00",
        "08:05:00 ",
        "NA",
    ]
    assert_parses(
        spark,
        lambda column: parsing.combine_date_time(date_col, column),
        valid,
        invalid,
    )


def test_fold_spelling_normalizes_case_accents_unicode_form_and_whitespace(spark):
    variants = [
        "Saída da pista",
        "SAÍDA  DA\tPISTA ",
        "Saída da pista",
        " saida da pista",
    ]
    assert_parses(
        spark, fold_spelling, dict.fromkeys(variants, "saida da pista") | {" ": ""}, []
    )


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ((-23.5, -46.25, -23.5, -46.25), 0),
        ((0.0, 179.5, 0.0, -179.5), pytest.approx(111.195, abs=1e-3)),
        ((30.0, 10.0, -30.0, -170.0), pytest.approx(20015.087, abs=1e-3)),
        ((None, 0.0, 0.0, 0.0), None),
    ],
)
def test_great_circle_distance(spark, positions, expected):
    distance = distance_km(*(lit(degrees).cast("double") for degrees in positions))
    assert spark.range(1).select(distance).first()[0] == expected


def test_control_characters_are_not_trimmed_as_whitespace(spark):
    values = ["\x017", "7\x7f", "7\x00", "\x1c7", " \x017", "7.0\x1f", "\t\x0b7\x0c\r "]
    df = spark.createDataFrame(zip(values), "text string")
    parsers = (parsing.to_int, parsing.to_float, parsing.parse_decimal_comma)
    parsed_df = df.select(*(parser("text") for parser in parsers))
    assert parsed_df.collect() == [(None, None, None)] * 6 + [(7, 7, 7)]
