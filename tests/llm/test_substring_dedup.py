"""Test substring deduplication against brute force, using small buckets to split suffix groups."""

import os
import random
import re
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm import substring_dedup
from roadlake.llm.parcels import deserialize_batch
from roadlake.llm.substring_dedup import (
    remove_spans_from_bytes,
    find_repeated_passages,
    remove_spans_from_text,
)
from roadlake.llm.suffix_sort import (
    compute_lcp_array,
    multikey_quicksort,
    sort_suffixes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def brute_force_removals(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = Counter()
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for offset in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            removal_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        expected[
            doc_id,
            len(text),
            sum(removal_mask),
            sum(key for key, _ in groupby(removal_mask)),
            retained_bytes,
        ] += 1
    return expected


def found(spark, rows: list[tuple], **options) -> Counter:
    docs_df = add_conflicting_columns(
        documents(spark, rows), "n_bytes", "repeated_spans", "id_hash"
    )
    result_df = find_repeated_passages(docs_df, **options).withColumn(
        "kept", remove_spans_from_bytes("text")
    )
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.repeated_spans),
            bytes(row.kept),
        )
        for row in result_df.collect()
    )


def brute_force_flags(rows: list[tuple], length: int, min_words: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    positions = [
        (row_idx, offset)
        for row_idx, text in enumerate(texts)
        for offset in range(len(text))
    ]
    suffixes = sorted(
        (texts[row_idx][offset : offset + length], row_idx, offset)
        for row_idx, offset in positions
    )
    flag_masks = [bytearray(len(text)) for text in texts]
    for left, right in pairwise(suffixes):
        common_prefix = os.path.commonprefix([left[0], right[0]])
        if len(common_prefix) == length or len(common_prefix.split()) >= min_words:
            for _, row_idx, offset in (left, right):
                flag_masks[row_idx][offset : offset + len(common_prefix)] = b"\1" * len(
                    common_prefix
                )
    return Counter(
        (doc_id, sum(mask), tuple(match.span() for match in re.finditer(b"\1+", mask)))
        for (doc_id, _), mask in zip(rows, flag_masks)
    )


def assert_flags_and_removals(
    spark, rows: list[tuple], length: int, min_words: int, **options
):
    docs_df = add_conflicting_columns(
        documents(spark, rows), "flagged_spans", "n_flagged"
    )
    result_df = find_repeated_passages(
        docs_df, min_bytes=length, flag_words=min_words, **options
    )
    actual_flags = Counter()
    actual_removals = Counter()
    for row in result_df.withColumn("kept", remove_spans_from_bytes("text")).collect():
        n_spans = len(row.repeated_spans)
        actual_flags[
            row.doc_id, row.n_flagged, tuple(map(tuple, row.flagged_spans))
        ] += 1
        actual_removals[
            row.doc_id, row.n_bytes, row.n_removed, n_spans, bytes(row.kept)
        ] += 1
    assert actual_flags == brute_force_flags(rows, length, min_words)
    assert actual_removals == brute_force_removals(rows, length)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"\0" * 7])).map(b"".join), min_size=1
    )
)
def test_multikey_quicksort_sorts_arbitrary_bytes(keys):
    order = multikey_quicksort(pa.array(keys))
    assert [keys[i] for i in order] == sorted(keys)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(sorted(keys))]
    assert compute_lcp_array(pa.array(keys), order).tolist() == expected_lcp


@pytest.mark.parametrize(("length", "letters"), [(2, 60), (9, 5), (23, 2)])
def test_removals_match_brute_force_on_random_text(spark, length, letters):
    rng = random.Random(length)
    alphabet = [chr(code) for code in range(letters)]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(120)))) for n in range(40)
    ]
    assert found(
        spark, rows, min_bytes=length, bucket_bytes=4_000
    ) == brute_force_removals(rows, length)


def test_detects_frequent_passage_across_buckets(spark, many_tasks):
    rng = random.Random(0)
    passage = generate_text(rng, 90, "bb")
    original = generate_text(rng, 150)
    texts = [replace_random_words(rng, original, rng.randrange(6)) for _ in range(30)]
    for _ in range(150):
        start = rng.randrange(len(passage) - 400)
        substring = passage[start : start + rng.randrange(370, 410)]
        texts.append(
            generate_text(rng, 40) + substring + generate_text(rng, rng.randrange(40))
        )
    rows = list(enumerate(texts))
    assert found(spark, rows, bucket_bytes=8_000) == brute_force_removals(rows, 400)


def test_removals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, repeated_text, split_text = (
        generate_text(rng, 90)[:size] for size in (400, 399, 450, 500)
    )
    long_text = generate_text(rng, 70_000)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{repeated_text}|{repeated_text}",
        split_text,
    ]
    texts += [split_text[:250], split_text[250:], "a" * 400, "b" * 401, "ab" * 900]
    texts += [
        long_text,
        long_text[262_000:][:900],
        *(f"<{generate_text(rng, n) * 30}>" for n in (3, 20, 40)),
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, generate_text(rng, 90)),
        (0, generate_text(rng, 90)),
    ]
    rows += [(99, generate_text(rng, 90))] * 2
    assert found(spark, rows) == brute_force_removals(rows, 400)


def test_duplicate_rows_do_not_cause_bucket_skew(spark, monkeypatch):
    bucket_sizes = []

    def sort_suffixes_spy(*args):
        buckets_df = sort_suffixes(*args)
        bucket_sizes.extend(
            len(deserialize_batch(row.suffixes)) for row in buckets_df.collect()
        )
        return buckets_df

    monkeypatch.setattr(substring_dedup, "sort_suffixes", sort_suffixes_spy)
    rng = random.Random(2)
    rows = [(None, generate_text(rng, 70))] * 1_000 + [
        (n, generate_text(rng, 70)) for n in range(20)
    ]
    assert found(spark, rows, bucket_bytes=20_000) == brute_force_removals(rows, 400)
    assert max(bucket_sizes) < 200


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    docs_df = documents(spark, [(1, "1 same é."), (2, "2 same è!"), (3, None)])
    result_df = find_repeated_passages(docs_df, min_bytes=5).orderBy("doc_id")
    assert result_df.select(
        remove_spans_from_text("text"), remove_spans_from_bytes("text")
    ).collect() == [
        ("1.", b"1\xa9."),
        ("2!", b"2\xa8!"),
        (None, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not found(spark, [])


@pytest.mark.parametrize(
    ("length", "words", "letters"),
    [(9, 2, "abcdefghij \t"), (23, 4, "ab "), (12, 3, "aé  \n")],
)
def test_flags_match_brute_force_on_random_text(spark, length, words, letters):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices(letters, k=rng.randrange(120)))) for n in range(40)]
    assert_flags_and_removals(spark, rows, length, words, bucket_bytes=4_000)


def test_flags_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, repeated_text = (
        " ".join(rng.choices("abcdef", k=n)) for n in (51, 50, 60)
    )
    texts = [
        at_threshold,
        f"<\n{at_threshold}\t>",
        f"< {below_threshold} >",
        f"[ {below_threshold} ]",
        f"{repeated_text}|{repeated_text}",
    ]
    texts += [f"{'x' * size}{repeated_text}{'y' * size}" for size in (100, 150, 390)]
    texts += [
        "z " * 51,
        "w " * 190,
        "uv " * 700,
        *[generate_text(rng, 90).replace(" ", "")] * 2,
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *[(None, " ".join(rng.choices("gh", k=70)))] * 3,
    ]
    assert_flags_and_removals(spark, rows, 400, 51, bucket_bytes=20_000)


def test_long_text_is_not_flagged_as_duplicate_of_itself(spark):
    long_text = " ".join(random.Random(4).choices("abcdefgh", k=400_000))
    docs_df = documents(spark, [(1, long_text), (2, long_text[262_100:262_201])])
    result_df = find_repeated_passages(docs_df, flag_words=51).orderBy("doc_id")
    assert result_df.select("n_removed", "flagged_spans").collect() == [
        (0, [(262_100, 262_201)]),
        (0, [(0, 101)]),
    ]
