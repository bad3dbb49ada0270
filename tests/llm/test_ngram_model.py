"""Test Bloom filter error bounds, and the n-gram model against an exact-count reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from roadlake.llm import bloom
from roadlake.llm.ngram_model import fit_ngram_model, score_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` words from a first-order Markov chain."""
    state = rng.randrange(50)
    return " ".join(
        f"W{(state := (7 * state + rng.randrange(4)) % 50)}" for _ in range(n_words)
    )


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def compute_exact_scores(training: list, texts: list) -> list[tuple]:
    """Compute the expected `score_texts` output using absolute discounting over exact counts."""
    padded = [("start", *tokens(text)) for text in training]
    counts = Counter(
        seq[i : i + n]
        for seq in padded
        for n in (1, 2, 3)
        for i in range(len(seq) - n + 1)
    )
    successors = Counter(ngram[:-1] for ngram in counts)
    total = sum(map(len, padded)) - len(padded) + 0.5 * max(successors[()], 1)
    results = []
    for seq in (("start", *tokens(text)) for text in texts):
        base_score = score = 0
        for i in range(1, len(seq)):
            probability = (counts[seq[i : i + 1]] + 0.5) / total
            base_score += math.log10(probability)
            for context in (seq[start:i] for start in (i - 1, i - 2) if start >= 0):
                if counts[context]:
                    discounted_count = max(counts[*context, seq[i]] - 1, 0)
                    probability = (
                        discounted_count + successors[context] * probability
                    ) / counts[context]
            score += math.log10(probability)
        results.append(
            (
                len(seq) - 1,
                sum(counts[(token,)] > 0 for token in seq[1:]),
                base_score,
                score,
            )
        )
    return results


@pytest.fixture(scope="module")
def training() -> list:
    rng = random.Random(0)
    return [
        generate_markov_text(rng, rng.randrange(40)) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    return [generate_markov_text(rng, size) for size in (30, 60, 30_000)] + [
        "w1\x0cnew\xa0w2",
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    training_df = documents(spark, ((None, text) for text in training))
    return fit_ngram_model(
        add_conflicting_columns(training_df, "shard"), block_bytes=400
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    known_keys, unknown_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(2, len(known_keys))
    levels = bloom.level_counts(1.5)
    bloom_filter = bloom.build_filter(known_keys, counts, 1.5, 16)
    ratios = bloom.lookup_counts(bloom_filter, known_keys, levels) / counts
    assert ratios.min() >= 0.75 and (ratios > 1.25).mean() < 0.006
    assert (bloom.lookup_counts(bloom_filter, unknown_keys, levels) > 0).mean() < 0.006
    assert len(bloom_filter) < 4.5 * len(known_keys)


def test_fine_quantization_matches_exact_scores(spark, training, texts):
    model = fit_ngram_model(
        documents(spark, enumerate(training)), base=1.001, bits_per_entry=4096
    )
    results = score_texts(documents(spark, enumerate(texts)), model).collect()
    for row, expected in zip(
        sorted(results), compute_exact_scores(training, texts), strict=True
    ):
        assert row[1:] == pytest.approx(expected, rel=2e-3)


def test_model_is_within_tolerance_and_outperforms_exact_baseline(
    spark, model, training, texts
):
    results = score_texts(
        add_conflicting_columns(documents(spark, enumerate(texts)), "score"), model
    ).collect()
    assert model.n_shards > 1 and model.statistics.n_tokens == sum(
        len(tokens(t)) for t in training
    )
    for row, (*baseline, score) in zip(
        sorted(results), compute_exact_scores(training, texts), strict=True
    ):
        assert row[1:4] == pytest.approx(baseline, rel=1e-12)
        assert row.score == pytest.approx(score, rel=0.1, abs=0.3)
    assert all(row.score > 0.6 * row.base_score for row in results[:3])


def test_shuffle_and_broadcast_scores_match(spark, model, texts):
    input_df = documents(spark, [*enumerate(texts), (None, "w1"), (None, "w1")])
    shuffled_df = score_texts(input_df, model, broadcast_bytes=0, block_bytes=300)
    assert Counter(shuffled_df.collect()) == Counter(
        score_texts(input_df, model).collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 100])
def test_empty_tables(spark, broadcast_bytes):
    model = fit_ngram_model(documents(spark, []))
    for rows, expected in [([], []), ([(1, "a b")], [(1, 3, 0, 0.0, 0.0)])]:
        result_df = score_texts(
            documents(spark, rows), model, broadcast_bytes=broadcast_bytes
        )
        assert result_df.collect() == expected
