"""Test WARC round trips and check the capture index against a plain sort, using synthetic pages."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from roadlake.llm.capture_index import build_capture_index, merge_runs
from roadlake.llm.urls import url_key
from roadlake.llm.warc import read_warc, write_warc
from roadlake.llm.warc_records import format_record, parse_records
from tests.compare import utc
from tests.llm.corpus import table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def test_payloads_round_trip_and_large_duplicates_refer_to_highest_page_id(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    pages = [
        (1, large_html, 10),
        (10, large_html, None),
        (9, large_html, 10),
        (None, large_html, 10),
    ]
    pages += [
        (2, small_html, None),
        (3, small_html, None),
        (4, None, None),
        (5, "", None),
        (6, warc_like_html, None),
    ]
    pages += [(10, large_html, None), (7, "y" * 17_000_000, None)]
    urls = [
        None,
        "",
        "http://a.test/ é\r\nWARC-Type: revisit",
        *["http://a.test/"] * len(pages),
    ]
    pages_df = table(
        spark,
        ((page_id, url, html) for (page_id, html, _), url in zip(pages, urls)),
        PAGES_SCHEMA,
    )
    write_warc(
        add_conflicting_columns(pages_df, "payload", "digest"),
        str(tmp_path),
        archive_bytes=1_000,
    )

    expected = Counter()
    for page_id, html, original_id in pages:
        payload = (html or "").encode()
        stored_fields = ("revisit", None) if original_id else ("response", payload)
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            original_id,
            *stored_fields,
        ] += 1
    records = read_warc(spark, str(tmp_path)).collect()
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    ]
    assert (
        Counter(tuple(record[column] for column in columns) for record in records)
        == expected
    )

    assert len({record.file for record in records}) > 3
    for record in records:
        gzip_member = (tmp_path / record.file).read_bytes()[record.offset :][
            : record.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record[3]}".encode()
        )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(pages)


def test_rejects_corrupted_archives():
    # Deliberately corrupted for the test.
    page = {"id": 1, "url": b"", "time": 0, "payload": b"hello", "original": None}
    valid_record = format_record(
        page | {"digest": hashlib.sha1(b"hello").hexdigest()}, 1
    )
    modified_records = (
        gzip.decompress(valid_record).replace(b"hello", payload)
        for payload in (b"jello", b"hell")
    )
    for corrupted_record in (
        valid_record[:-5],
        *map(gzip.compress, modified_records),
        gzip.compress(b"HTTP/1.1"),
    ):
        with pytest.raises(ValueError):
            list(parse_records(memoryview(corrupted_record)))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=20))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org": "org,example)/",
        "http://m.example.org:8080/a b\n?": "org,example,m:8080)/a%20b",
        None: ")/",
    }
    result_df = table(spark, zip(expected_keys), "url string").select(
        "url", url_key(col("url"))
    )
    assert dict(result_df.collect()) == expected_keys


def test_capture_index_is_sorted_across_ranges_with_skewed_urls(
    spark, many_tasks, tmp_path
):
    rng = random.Random(0)
    start = utc("2024-03-10T01:00:00")
    hosts = rng.choices(["hot", "a", "b.a", "ab", "z"], [6, 1, 1, 1, 1], k=400)
    timestamps = [start + timedelta(minutes=rng.randrange(200)) for _ in hosts]
    pages = [
        (n, f"http://{host}.test/", "x", ts)
        for n, (host, ts) in enumerate(zip(hosts, timestamps))
    ]
    write_warc(
        table(spark, pages, f"{PAGES_SCHEMA}, at timestamp"),
        str(tmp_path),
        time_column="at",
    )

    index_df = build_capture_index(
        read_warc(spark, str(tmp_path)), range_rows=40, run_bytes=5_000
    )
    captures = index_df.orderBy("position").collect()
    keys = [",".join(["test", *host.split(".")[::-1]]) + ")/" for host in hosts]
    expected = [(key, f"{ts:%Y%m%d%H%M%S}") for key, ts in zip(keys, timestamps)]
    assert [row[:2] for row in captures] == sorted(expected)
    assert all(row[:2] == expected[row.page_id] for row in captures)
    assert [row.position for row in captures] == list(range(1, 401))
    expected_capture_numbers = [
        n + 1 for _, count in sorted(Counter(keys).items()) for n in range(count)
    ]
    assert [row.capture_no for row in captures] == expected_capture_numbers


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_index(read_warc(spark, str(tmp_path))).collect() == []
