"""Test GRU gradients, and language identification on held-out synthetic texts."""

import random

import numpy as np
import pytest

from roadlake.llm import gru
from roadlake.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    languages = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 10
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (None, "ka", "aa"),
        (500, None, "dd"),
        (501, "", "dd"),
        (502, "schung", None),
    ] * 2
    return fit_language_identifier(
        table(spark, rows, LABELLED_SCHEMA), sample_rows=200, steps=150
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (6, 5))
    labels = np.array([0, 1, 2, 1, 0])
    symbols[4:, 1] = gru.PADDING

    def compute_loss() -> float:
        label_probs = gru.predict_proba(network, symbols)[:, labels, np.arange(5)]
        return -np.log(label_probs[symbols != gru.PADDING]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradient(network, symbols, labels)
    ):
        for index in list(np.ndindex(weights.shape))[:24]:
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    middle_probs = gru.predict_proba(network, windows)[1, 0]
    padded = np.pad(windows, [(0, 5), (0, 0)], constant_values=gru.PADDING)
    assert len(set(middle_probs)) == 3
    assert gru.predict_proba(network, padded)[1, 0] == pytest.approx(middle_probs)


def test_identifies_all_languages_despite_class_imbalance(spark, identifier):
    rng = random.Random(1)
    rows = [
        (7, generate_text(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in range(3, 60)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), identifier
    ).collect()
    assert identifier.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_long_text_is_scored_in_full_and_spans_cover_every_byte(spark, identifier):
    rng = random.Random(2)
    aa_text = generate_text(rng, 10_000, "aa") + " "
    cc_text = generate_text(rng, 20_000, "cc")
    row = identify_languages(
        documents(spark, [(1, aa_text + cc_text)]), identifier, spans=True
    ).first()
    n_bytes = len(row.text.encode())
    assert (row.lang_pred, row.score) == (
        "cc",
        pytest.approx(1 - len(aa_text) / n_bytes, abs=0.02),
    )
    assert [span.start for span in row.lang_spans] + [n_bytes] == [0] + [
        s.end for s in row.lang_spans
    ]
    n_aa_bytes = sum(
        span.end - span.start for span in row.lang_spans if span.lang == "aa"
    )
    assert n_aa_bytes == pytest.approx(len(aa_text), rel=0.02)


def test_texts_without_letters_are_undetermined(spark, identifier):
    texts = [None, "", " \n", "12 + 7", "🚧", "я", "я"]
    input_df = add_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "score", "LANG_PRED"
    )
    predictions = identify_languages(input_df, identifier, spans=True).collect()
    assert [(row.lang_pred, row.score, row.lang_spans) for row in predictions[:5]] == [
        ("und", 0, [])
    ] * 5
    assert predictions[5] == predictions[6] and predictions[5].lang_pred == "cc"


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_empty_or_single_language_training_data(spark, rows, expected):
    identifier = fit_language_identifier(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(1, "ein")]), identifier).first()[2:]
        == expected
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []
