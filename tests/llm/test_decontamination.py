"""Test benchmark contamination detection against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter

import pytest

from roadlake.llm.decontamination import detect_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(
    rows: list[tuple], items: list[tuple], containment: float = 1
) -> Counter:
    def meets_containment(span: list, window: list) -> bool:
        offsets = range(max(1, len(window) - 2))
        n_matches = sum(span[i : i + 3] == window[i : i + 3] for i in offsets)
        return n_matches >= math.ceil(containment * len(offsets))

    tokenized_items = [(item_id, words(text)) for item_id, text in items if words(text)]
    windows = [
        (item_id, tokens[i : i + 10])
        for item_id, tokens in tokenized_items
        for i in range(max(1, len(tokens) - 9))
    ]
    vocabulary = {word for _, tokens in tokenized_items for word in tokens}
    expected = Counter()
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = words(text), set(), set()
        for start in (
            i for i in range(len(tokens)) if vocabulary.intersection(tokens[i : i + 10])
        ):
            for item_id, window in windows:
                span = tokens[start : start + len(window)]
                if len(span) == len(window) and meets_containment(span, window):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        expected[
            doc_id,
            len(tokens),
            len(hit_positions),
            tuple(sorted(item_ids - {None})),
            bool(hit_positions),
        ] += 1
    return expected


def found(spark, rows: list[tuple], items: list[tuple], **options) -> Counter:
    input_df = add_conflicting_columns(
        documents(spark, rows), "n_hit", "words", "item_ids", "id_hash"
    )
    result_df = detect_contamination(
        input_df, add_conflicting_columns(table(spark, items, ITEMS_SCHEMA)), **options
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    )


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    long_item, short_item, template = (
        generate_text(rng, size) for size in (30, 10, 12)
    )
    items = [
        (9, long_item),
        (9, long_item),
        (10, short_item),
        (11, "Érable 42"),
        (12, "solo"),
    ]
    items += [(13, "la " * 12), (14, None), (15, "?!"), (None, "one two three four")]
    items += [(20 + i, f"{template} {generate_text(rng, 5)}") for i in range(3)]

    def get_excerpt(start: int, end: int) -> str:
        return " ".join(long_item.split()[start:end])

    texts = [
        long_item.upper(),
        get_excerpt(0, 9),
        get_excerpt(0, 10),
        f"x {get_excerpt(20, 30)}",
    ]
    texts += [
        f"{get_excerpt(0, 12)} x {get_excerpt(9, 25)}",
        generate_text(rng, 30_000, "cc") + " solo",
    ]
    texts += [
        short_item.replace(" ", "_,\n"),
        "ÉRABLE-42",
        "érable 42",
        "solo solos solo",
        "la " * 25,
    ]
    texts += ["one two three four", "two three four", template]
    texts += [
        f"{generate_text(rng, 8)} {replace_random_words(rng, long_item, n_edits)}"
        for n_edits in range(8)
    ]
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, short_item),
        (0, short_item),
        (0, short_item),
    ], items


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_occurrences_match_brute_force(spark, many_tasks, planted, broadcast_rows):
    assert found(spark, *planted, broadcast_rows=broadcast_rows) == brute_force(
        *planted
    )


def test_lower_containment_detects_edited_passages(spark, planted):
    expected = brute_force(*planted, containment=0.625)
    assert (
        found(spark, *planted, containment=0.625) == expected != brute_force(*planted)
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert found(spark, rows, items) == brute_force(rows, items)
