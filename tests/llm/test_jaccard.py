"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from roadlake.llm.jaccard import drop_similar_texts, link_similar_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_components,
    generate_text,
    add_conflicting_columns,
)


def brute_force(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(1, len(tokens) - width + 1))
            if tokens
        }
        for tokens in tokenized_texts
    ]

    def is_linked(left: int, right: int) -> bool:
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        return (
            intersection_size > 0
            and intersection_size >= Fraction(threshold) * union_size
        )

    ids = [doc_id for doc_id, _ in rows]
    components = brute_force_components(ids, is_linked)
    return [
        (i, len(shingles), min_id, n_links)
        for i, shingles, (n_links, min_id) in zip(ids, shingle_sets, components)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    original = generate_text(rng, 120)
    template = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [replace_random_words(rng, original, rng.randrange(5)) for _ in range(120)]
    texts += [f"{template} {generate_text(rng, rng.randrange(25))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 200),
        generate_text(rng, 100),
    ]
    for _ in range(15):
        texts.append(replace_random_words(rng, texts[-1], 1))
    numbers = [str(number) for number in range(24)]
    texts += [" ".join(numbers[:size]) for size in (16, 19, 20, 23, 24)]
    texts += [
        "One  two",
        "\tone\x0btwo ",
        "one\xa0two",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, original),
        (None, "alone"),
        (3, template),
        (3, template),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_components_match_brute_force_with_skewed_cells(
    spark, many_tasks, rows, width, threshold
):
    result_df = link_similar_texts(
        add_conflicting_columns(documents(spark, rows), "component_id", "digest"),
        shingle_words=width,
        threshold=float(threshold),
        block_rows=12,
        block_bytes=40_000,
    )
    expected = brute_force(rows, width, threshold)
    assert Counter(result_df.collect()) == Counter(row[:3] for row in expected)


def test_each_link_is_counted_once(spark, rows):
    result_df = link_similar_texts(
        documents(spark, rows), count_links=True, block_rows=25
    )
    assert Counter(result_df.collect()) == Counter(brute_force(rows, 5, "0.8"))


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    expected_rows = [
        (2, "a b"),
        (2, "c"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "d"),
        (8, "e"),
    ]
    duplicate_rows = [(3, "A  b"), (None, "a b"), (None, "d"), (8, "e"), (5, None)]
    input_df = add_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows), "component_id"
    )
    result_df = drop_similar_texts(input_df)
    assert result_df.columns == input_df.columns
    assert Counter(result_df.select("doc_id", "text").collect()) == Counter(
        expected_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_only_input(spark, rows):
    assert link_similar_texts(documents(spark, rows)).collect() == [(1, 0, 1)] * len(
        rows
    )
