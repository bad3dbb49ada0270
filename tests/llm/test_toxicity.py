"""Test the string kernel against a reference implementation and toxicity on synthetic insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadlake.llm import string_kernel
from roadlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

INSULTS = ["blorgwit", "snivelhog", "dumquat"]
LABELS_SCHEMA = "doc_id long, toxic int"


def normalized_kernel(left: bytes, right: bytes, decay: float) -> float:
    def extract_features(string: bytes) -> Counter:
        features = Counter()
        for indices in combinations(range(len(string)), 4):
            features[bytes(string[i] for i in indices)] += decay ** (
                indices[-1] - indices[0] - 3
            )
        return features

    a = extract_features(left)
    b = extract_features(right)
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return norm_product and sum(a[key] * b[key] for key in a) / norm_product


def generate_text_with_insults(rng: random.Random, *insults: str) -> str:
    sentences = [
        f"{generate_text(rng, 4)} {word} {generate_text(rng, 3)}."
        for word in ("", "", *insults)
    ]
    return " ".join(rng.sample(sentences, len(sentences)))


@pytest.fixture(scope="module")
def family() -> str:
    return generate_text(random.Random(9), 80)


@pytest.fixture(scope="module")
def model(spark, family):
    rng = random.Random(0)
    toxic_texts = [
        generate_text_with_insults(rng, *rng.choices(INSULTS, k=rng.randint(1, 3)))
        for _ in range(60)
    ]
    toxic_texts += [
        f"{replace_random_words(rng, family, 1)} dumquat" for _ in range(30)
    ]
    clean_texts = [
        generate_text_with_insults(rng, *[""] * rng.randrange(6)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 1), (1, None), (None, 1), (10**6, 1)]
    docs_df = documents(spark, [*enumerate(toxic_texts + clean_texts), (None, "ka")])
    return fit_toxicity(
        add_conflicting_columns(docs_df, "toxic"),
        table(spark, labels, LABELS_SCHEMA),
        landmarks=128,
    )


def test_kernel_matrix_sums_and_nystrom_features_match_reference():
    rng = random.Random(1)
    strings = [
        bytes(rng.choices([0, 5, 41], k=size)) for size in [0, 3, *range(4, 12), 7, 7]
    ]
    expected = np.array(
        [[normalized_kernel(left, right, 0.7) for right in strings] for left in strings]
    )
    strings, weights = pa.array(strings), np.arange(len(strings)) - 4.0
    assert string_kernel.kernel_matrix(strings, strings, 0.7) == pytest.approx(
        expected, abs=1e-5
    )
    sums = string_kernel.kernel_sums(
        strings, string_kernel.build_weight_table(strings, weights, 0.7), 0.7
    )
    assert sums == pytest.approx(expected @ weights, abs=1e-4)
    features = expected @ string_kernel.nystrom_map(strings, 0.7)
    assert features @ features.T == pytest.approx(expected, abs=1e-3)


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(2)
    obfuscated_insults = ["BLORGWIT!", "blorrgwit", "snivelxhog", "snivlhog"]
    obfuscated_insults += ["d.u.m.q.u.a.t", "d u m q u a t"]
    toxic_texts = [
        generate_text_with_insults(rng, word, word)
        for word in INSULTS + obfuscated_insults
    ]
    clean_texts = [generate_text_with_insults(rng, "") for _ in range(100)]
    predictions = score_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), model
    ).collect()
    assert [row.predicted for row in predictions] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert predictions[3].insults == ["blorgwit"] * 2


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, model, family):
    assert score_toxicity(documents(spark, [(1, family)]), model).first().insults == []


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = f"{generate_text(random.Random(3), 30_000)} {'z' * 5_000} dumquat"
    docs_df = documents(spark, ((None, text) for text in [*EDGE_CASE_TEXTS, long_text]))
    *edge_case_rows, long_text_row = score_toxicity(
        add_conflicting_columns(docs_df, "score", "predicted"), model
    ).collect()
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in edge_case_rows)
    assert edge_case_rows[0].score == edge_case_rows[
        1
    ].score and long_text_row.insults == ["dumquat"]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_handles_insufficient_training_data(spark, labels):
    docs_df = documents(spark, [(1, "karimo tune")])
    model = fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().predicted == (labels == [(1, 1)])
    assert score_toxicity(documents(spark, []), model).collect() == []
