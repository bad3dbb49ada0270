"""Test URL rules on handwritten cases and character n-gram models on held-out synthetic URLs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadlake.llm.queries import URL_RULES
from roadlake.llm.url_filter import filter_urls, fit_url_model, score_urls
from tests.llm.corpus import generate_text, table, add_conflicting_columns

CASES = [
    (
        "http://A.Example.NET/en/x?q=/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("x://net/", "net", "/", "net/", "block"),
    ("http://a.net?x=/", "a.net", "", None, None),
    ("http://a.net:80/", "a.net:80", "/", None, None),
    ("http://internet/", "internet", "/", None, None),
    (
        "https://example.com/de/\n1#a?b",
        "example.com",
        "/de/\n1",
        "example.com/de/",
        "block",
    ),
    ("https://example.com/de", "example.com", "/de", None, None),
    ("://É.org/fr/http://a.net/", "É.org", "/fr/http://a.net/", "org/fr/", "allow"),
    (
        "http://a.org/fr/" + "x" * 200_000,
        "a.org",
        "/fr/" + "x" * 200_000,
        "org/fr/",
        "allow",
    ),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def create_labelled_urls(spark, seed: int, wrong: float = 0):
    rng, rows = random.Random(seed), []
    for is_blocked in rng.choices([False, True], [3, 1], k=3_000):
        host, path = generate_text(rng, 2, "bb" if is_blocked else "aa").split()
        rows.append(
            (f"https://{host}.test/{path}", is_blocked != (rng.random() < wrong))
        )
    return table(spark, rows, "url string, bad boolean")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    urls_df = table(spark, (case[:1] for case in CASES * 2), "url string")
    rows = filter_urls(
        add_conflicting_columns(urls_df, "host", "verdict", "_url"), URL_RULES
    ).collect()
    for row, (*expected_fields, rule_verdict) in zip(rows, CASES * 2, strict=True):
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert [row.url, row.host, row.path, row.rule, row.verdict] == [
            *expected_fields,
            rule_verdict or model_verdict,
        ]


def test_classifies_unseen_urls_with_calibrated_probabilities(spark):
    model = fit_url_model(create_labelled_urls(spark, 0, wrong=0.1), col("bad"))
    predictions = score_urls(create_labelled_urls(spark, 1), model).toPandas()
    assert ((predictions.block_probability > 0.5) == predictions.bad).mean() > 0.93
    assert predictions.block_probability.mean() == pytest.approx(
        0.25 * 0.9 + 0.75 * 0.1, abs=0.04
    )


def test_model_probabilities_sum_to_one_and_context_count_is_bounded(spark):
    model = fit_url_model(
        create_labelled_urls(spark, 2), col("bad"), order=3, min_context_share=0.01
    )
    context_indices = np.searchsorted(model.contexts, model.grams >> 8)
    for class_idx in (0, 1):
        total = (
            np.bincount(context_indices, model.shares[:, class_idx])
            + model.escapes[:, class_idx]
        )
        assert total == pytest.approx(np.ones(len(total)))
    assert 4 < len(model.contexts) <= 1 + 3 * 100


@pytest.mark.parametrize(
    ("rows", "rules"), [([], URL_RULES), ([("http://a.net/",)], [])]
)
def test_allows_all_urls_without_training_data(spark, rows, rules):
    result_df = filter_urls(table(spark, rows, "url string"), rules).select(
        "rule", "verdict"
    )
    assert result_df.collect() == [(None, "allow")] * len(rows)
