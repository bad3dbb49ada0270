"""Tests for bronze and silver transformations and generic row operators on hand-written records."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql.functions import col, desc, lit, nullif

from roadlake.operators import layers, rows
from roadlake.schema import BRONZE_SCHEMA, SILVER_SCHEMA
from tests.compare import assert_same_table, sorted_rows
from tests.samples import create_df, record


def unlabelled_record(**overrides) -> dict:
    return record(classificacao_acidente="NA", **overrides)


RECORDS = [
    unlabelled_record(id=1, pessoas=4, mortos=1, feridos_leves=1),
    unlabelled_record(id=2, feridos_graves=1, km="12,5"),
    unlabelled_record(id=3, data_inversa="29/02/2024", br="NA"),
    record(id=4, pessoas=3, mortos=1, veiculos="2.7"),
    record(id=5, tipo_acidente=""),
    record(id=6, data_inversa="31/02/2023"),
    unlabelled_record(id=7, horario="25:61:00", pessoas=0, latitude="1.234,5"),
    unlabelled_record(id=8, mortos="NA", feridos_leves=2, feridos_graves="NA"),
    record(id=9, uf=None),
    record(id=10, classificacao_acidente="na", pessoas=1, mortos=2),
    unlabelled_record(id=11, mortos="0.5", feridos_leves="0.5"),
    record(id=12, data_inversa="2024-01-08"),
]


def test_bronze_keeps_every_record(spark):
    bronze_df = layers.to_bronze(create_df(spark, RECORDS))
    assert bronze_df.schema == BRONZE_SCHEMA
    by_id = {row.id: row for row in bronze_df.collect()}
    assert len(by_id) == len(RECORDS)
    assert (by_id["3"].data_inversa, by_id["3"].ano) == (date(2024, 2, 29), 2024)
    assert (by_id["6"].data_inversa, by_id["6"].ano, by_id["5"].tipo_acidente) == (
        None,
        None,
        None,
    )


def test_silver_filters_repairs_and_enriches_records(spark):
    silver_df = layers.to_silver(layers.to_bronze(create_df(spark, RECORDS)))
    assert silver_df.schema == SILVER_SCHEMA
    assert sorted_rows(
        silver_df.select("id", "classificacao_acidente", "percentual_fatalidades")
    ) == [
        (1, "Com Vitimas Fatais", 25.0),
        (2, "Com Vitimas Feridas", 0.0),
        (3, "Sem Vitimas", 0.0),
        (4, "Sem Vítimas", 1 / 3 * 100),
        (7, "Sem Vitimas", None),
        (8, "Sem Vitimas", None),
        (10, "na", 200.0),
        (11, "Com Vitimas Feridas", 0.0),
    ]


def test_unparseable_values_become_null_without_dropping_rows(spark):
    silver_df = layers.raw_to_silver(create_df(spark, RECORDS)).filter(
        "id IN (2, 3, 4, 7)"
    )
    default_timestamp = datetime(2023, 3, 5, 8, 5)
    assert sorted_rows(
        silver_df.select("id", "br", "km", "veiculos", "latitude", "data_horario")
    ) == [
        (2, 116, None, 1, -23.5, default_timestamp),
        (3, None, 12.5, 1, -23.5, datetime(2024, 2, 29, 8, 5)),
        (4, 116, 12.5, 2, -23.5, default_timestamp),
        (7, 116, 12.5, 1, None, None),
    ]


def test_raw_to_silver_matches_conversion_via_bronze(spark):
    raw_df = create_df(spark, RECORDS * 2).withColumn(
        "lane", nullif(col("id").cast("int"), lit(4))
    )
    assert_same_table(
        layers.raw_to_silver(raw_df), layers.to_silver(layers.to_bronze(raw_df))
    )


def test_clean_is_idempotent(spark):
    cleaned_df = layers.clean(layers.to_bronze(create_df(spark, RECORDS)))
    assert_same_table(layers.clean(cleaned_df), cleaned_df)


def test_nan_is_not_treated_as_missing(spark):
    df = spark.createDataFrame(pa.table({"a.b": [1.0, float("nan"), None]}))
    assert rows.drop_incomplete(df).count() == 2
    assert rows.filter_missing(df, "a.b").count() == 1


def test_json_omits_nulls_and_uses_minimal_escaping(spark):
    df = spark.createDataFrame(pa.table({"text": ['"a"/\\\t\x1f🚧í', None]}))
    values = [row.value for row in rows.to_json_rows(df).collect()]
    assert values == ['{"text":"\\"a\\"/\\\\\\t\\u001F🚧í"}', "{}"]
    assert json.loads(values[0]) == {"text": '"a"/\\\t\x1f🚧í'}


def test_preview_returns_complete_rows(spark):
    silver_df = layers.raw_to_silver(create_df(spark, RECORDS))
    preview_rows = sorted_rows(rows.preview(silver_df))
    assert len(set(preview_rows)) == 5 and set(preview_rows) <= set(
        sorted_rows(silver_df)
    )
    assert rows.preview(silver_df, 100).count() == 8
    assert [row.id for row in rows.preview(silver_df, 2, [desc("id")]).collect()] == [
        11,
        10,
    ]
