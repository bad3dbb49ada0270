"""Tests for model holdout accuracy on the sample tables, edge cases and minimal training data."""

import os
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from roadlake import dataset
from roadlake.models import queries
from roadlake.models.accident_types import predict_types
from roadlake.models.anomalies import score_anomalies
from roadlake.models.forecast import forecast_months
from roadlake.models.outcomes import predict_severity, score_fatal_risk
from roadlake.operators.layers import apply_types, to_bronze
from roadlake.plans.lake import write_by_year, read_silver
from tests.compare import select, sorted_rows
from tests.samples import create_df, record, create_silver_df

RECENT_DATE_FIELD = {"data_inversa": "05/03/2024"}


@pytest.fixture(scope="module")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def test_severity_model_beats_majority_class_baseline(spark, data_dir):
    scored = queries.severity_label_model(spark, data_dir).toPandas()
    labeled = scored[scored.source_label != "NA"]
    baseline = labeled.source_label.value_counts(normalize=True).max()
    assert (labeled.predicted_label == labeled.source_label).mean() > baseline + 0.15


def test_accident_type_model_beats_majority_class_baseline(spark, data_dir):
    scored = queries.accident_type_model(spark, data_dir).toPandas()
    labeled = scored[scored.tipo_acidente.fillna("NA") != "NA"]
    baseline = labeled.tipo_acidente.value_counts(normalize=True).max()
    assert (labeled.predicted_type == labeled.tipo_acidente).mean() > baseline + 0.45


def test_accident_type_model_supports_hundreds_of_classes(spark):
    labels = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    train = [record(tipo_acidente=label, relato=f"Houve {label}.") for label in labels]
    bronze = to_bronze(
        create_df(spark, train * 3 + [row | RECENT_DATE_FIELD for row in train])
    )
    predictions_df = predict_types(bronze, 2024).select(
        "tipo_acidente", "predicted_type"
    )
    assert sorted_rows(predictions_df) == [(label, label) for label in labels]


def test_rare_cause_and_high_people_count_each_increase_risk(spark):
    common = [record(causa_acidente=f"c{i}", pessoas=6) for i in range(300)] * 41
    rare = record(id=2, causa_acidente="z", pessoas=6)
    many_people = record(id=3, pessoas=60)
    fatal = [rare] * 40 + [row | {"pessoas": "60"} for row in common[1:41]]
    holdout = [row | RECENT_DATE_FIELD for row in (common[0], rare, many_people)]
    silver = create_silver_df(
        spark, common + [row | {"mortos": "1"} for row in fatal] + holdout
    )
    risk = {row.id: row.risk for row in score_fatal_risk(silver, 2024).collect()}
    assert risk[1] < 0.01 and min(risk[2], risk[3]) > 0.5


def test_scoring_works_after_table_write_in_same_session(spark, tmp_path):
    silver = create_silver_df(
        spark, [record(mortos=1), record(), record(**RECENT_DATE_FIELD)]
    )
    write_by_year(silver, str(tmp_path))
    scored = score_fatal_risk(read_silver(spark, str(tmp_path)), 2024)
    assert scored.first().risk == pytest.approx(0.5)


def test_risk_model_trains_on_prior_years_only(spark):
    train = [
        record(causa_acidente="Sono", mortos=1),
        record(causa_acidente="Chuva"),
    ] * 50
    holdout = [
        record(id=1, causa_acidente="Sono", **RECENT_DATE_FIELD),
        record(id=2, causa_acidente="Chuva", mortos=1, **RECENT_DATE_FIELD),
        record(
            id=3,
            causa_acidente="Never seen",
            horario="NA",
            pessoas="NA",
            **RECENT_DATE_FIELD,
        ),
    ]
    scored = score_fatal_risk(create_silver_df(spark, train + holdout * 200), 2024)
    risk = {row.id: row.risk for row in scored.collect()}
    assert risk[1] > 0.8 and risk[2] < 0.2 and risk[3] == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [
        ([], (0.0, "Sem Vítimas", None)),
        (
            [record(mortos=1, classificacao_acidente="Com Vítimas Fatais")],
            (1.0, "Com Vítimas Fatais", "Batida"),
        ),
    ],
)
def test_classifiers_handle_zero_or_one_training_row(spark, earlier, expected):
    unlabeled = record(
        classificacao_acidente="NA", tipo_acidente="NA", **RECENT_DATE_FIELD
    )
    bronze = to_bronze(create_df(spark, [*earlier, unlabeled]))
    typed_df = apply_types(bronze)
    model_inputs = {
        score_fatal_risk: typed_df,
        predict_severity: typed_df,
        predict_types: bronze,
    }
    results = [model(df, 2024) for model, df in model_inputs.items()]
    assert tuple(result.first()[-1] for result in results) == expected


def test_forecast_has_no_leakage_from_target_year(spark, awkward_dir):
    silver = dataset.silver(spark, awkward_dir)
    with_target_year, without_target_year = (
        sorted_rows(forecast_months(df, 2024).drop("actual"))
        for df in (silver, silver.where("ano < 2024"))
    )
    assert with_target_year == without_target_year
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in without_target_year)


def test_injected_anomalies_score_high_and_report_main_facet(spark, data_dir):
    # Synthetic data: copies of a normal accident, each with one injected anomaly.
    silver = dataset.silver(spark, data_dir)
    scores_df = score_anomalies(silver)
    assert scores_df.count() == silver.count()
    normal_id = scores_df.where("id IS NOT NULL").orderBy("score", "id").first().id
    normal_df = silver.where(col("id") == normal_id).limit(1)
    anomalies = {
        "place": {"latitude": lit(48.0), "longitude": lit(11.0)},
        "scale": {"veiculos": lit(400)},
        "totals": {"feridos": lit(77)},
        "label": {"classificacao_acidente": lit("Fatal?")},
        "year": {"ano": lit(2099)},
    }
    for facet, overrides in anomalies.items():
        silver = silver.unionByName(
            normal_df.withColumns({**overrides, "municipio": lit(facet)})
        )

    scored = score_anomalies(silver).toPandas()
    injected = scored[scored.municipio.isin(anomalies)]
    assert scored.score.notna().all()
    assert (
        len(injected) == len(anomalies)
        and (injected.main_facet == injected.municipio).all()
    )
    assert injected.score.min() > scored.score.quantile(0.8)
    assert injected.set_index("municipio").score["scale"] > scored.score.quantile(0.98)
