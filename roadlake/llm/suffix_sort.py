"""Distributed construction of a suffix array and its longest common prefix (LCP) array.

Suffixes are range-partitioned on their leading bytes using sampled splitters. One task sorts each
bucket with multikey quicksort. The boundary suffixes of adjacent buckets are then compared, so a
common prefix is detected even if the suffixes that share it span many buckets.

A suffix is a row of `SUFFIX_SCHEMA`: the row key of its text, its `position` in that text, its
leading bytes as `key`, and any left context the caller needs as `before`.
"""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadlake.llm import arrays
from roadlake.llm.parcels import deliver, serialize_batch, deserialize_batch
from roadlake.llm.splitters import assign_buckets, choose_splitters, sampling_step
from roadlake.workspace import Store

SUFFIX_SCHEMA = pa.schema(
    {
        "id_hash": pa.int64(),
        "text_hash": pa.int64(),
        "position": pa.int64(),
        "before": pa.large_binary(),
        "key": pa.large_binary(),
    }
)

Batches = Iterator[pa.RecordBatch]

_SORTED_BUCKET_SCHEMA = (
    "bucket int, suffixes binary, first_key binary, last_key binary,"
    "with_first array<long>, with_last array<long>"
)
_SHUFFLE_BATCH_BYTES = 2**24

# A radix digit packs up to seven key bytes followed by the count of valid bytes.
_DIGIT_BYTES = 7
_LEADING_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(8)], np.uint64
)
_BYTE_THRESHOLDS = np.array([256**count for count in range(8)], np.uint64)


class Bucket(NamedTuple):
    """A contiguous range of the suffix array, with placeholders for suffixes in other buckets.

    `shared[i]` is the LCP length of entries i and i + 1, and `entries` holds the indices of this
    bucket's `suffixes`. There is one placeholder per distinct LCP length between the bucket's first
    suffix and an earlier one, or between its last suffix and a later one.
    """

    suffixes: pa.RecordBatch
    entries: np.ndarray
    shared: np.ndarray

    def without(self, drop_mask: np.ndarray) -> "Bucket":
        """Return the bucket with the masked suffixes removed and its LCP array updated."""
        keep_mask = np.ones(len(self.shared) + 1, bool)
        keep_mask[self.entries[drop_mask]] = False
        entries = (np.cumsum(keep_mask) - 1)[self.entries[~drop_mask]]
        return Bucket(
            self.suffixes.filter(~drop_mask),
            entries,
            _subset_lcp(self.shared, keep_mask),
        )


def sort_suffixes(
    source_df: DataFrame,
    extract_suffixes: Callable[[Batches], Batches],
    min_lcp: int,
    min_match_bytes: int,
    bucket_size: int,
    store: Store,
) -> DataFrame:
    """Sort the suffixes produced by `extract_suffixes`. Read the result with `read_buckets`.

    Each bucket receives about `bucket_size` suffixes. It keeps those whose LCP with another suffix
    could reach `min_lcp` bytes and, including the left context, `min_match_bytes` bytes.
    """
    step = sampling_step(bucket_size)

    def sample_keys(batches: Batches) -> Batches:
        for suffixes in extract_suffixes(batches):
            keys = suffixes["key"].filter(_compute_salts(suffixes) % step == 0)
            yield pa.record_batch({"key": keys.cast(pa.binary())})

    splitters = choose_splitters(
        source_df.mapInArrow(sample_keys, "key binary"), bucket_size
    )

    def partition_suffixes(batches: Batches) -> Batches:
        for suffixes in arrays.coalesce_batches(
            filter(len, extract_suffixes(batches)), _SHUFFLE_BATCH_BYTES
        ):
            bucket_ids = assign_buckets(
                suffixes["key"], splitters, _compute_salts(suffixes) // step
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts = arrays.run_starts(bucket_ids[order])
            payloads = [
                serialize_batch(suffixes.take(rows))
                for rows in np.split(order, starts[1:])
            ]
            target_buckets = bucket_ids[order[starts]].astype(np.int32)
            yield pa.record_batch({"bucket": target_buckets, "suffixes": payloads})
        arrays.release_memory()

    def sort_partition(bucket_id: int, records: Iterator[dict]) -> Batches:
        suffixes = pa.concat_batches(
            [deserialize_batch(record["suffixes"]) for record in records]
        )
        yield _sort_bucket(bucket_id, suffixes, min_lcp, min_match_bytes)

    payloads_df = source_df.mapInArrow(
        partition_suffixes, "bucket int, suffixes binary"
    )
    buckets_df = store(
        deliver(
            payloads_df,
            "bucket",
            len(splitters) + 1,
            sort_partition,
            _SORTED_BUCKET_SCHEMA,
        ),
        "suffixes",
    )
    # Like the splitters, the boundary LCPs are one small row per task, so they can be broadcast.
    return buckets_df.select("bucket", "suffixes").join(
        broadcast(_compute_boundary_lcps(buckets_df)), "bucket"
    )


def read_buckets(batches: Batches) -> Iterator[Bucket]:
    """Deserialize buckets from batches of `sort_suffixes` output."""
    for batch in batches:
        for payload, earlier_lcps, later_lcps in zip(
            batch["suffixes"], batch["earlier"], batch["later"]
        ):
            suffixes = deserialize_batch(payload.as_py())
            local_lcps = suffixes["shared"].to_numpy()[:-1]
            lcps = np.concatenate(
                [earlier_lcps.values, local_lcps, later_lcps.values[::-1]]
            )
            entries = len(earlier_lcps) + np.arange(len(suffixes))
            yield Bucket(suffixes.drop_columns("shared"), entries, lcps)


def multikey_quicksort(keys: pa.Array) -> np.ndarray:
    """Return sort indices for byte strings, three-way partitioning all unsorted ranges at once."""
    read_digits = _make_digit_reader(keys)
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    slots = np.arange(len(keys))
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while len(slots):
        rows = order[slots]
        partition_ids = arrays.sizes_to_run_ids(sizes)
        digits = read_digits(rows, depths[partition_ids])
        pivots = digits[arrays.sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
        row_sides = np.add(
            digits >= pivots[partition_ids],
            digits > pivots[partition_ids],
            dtype=np.int8,
        )

        sizes = np.bincount(3 * partition_ids + row_sides, minlength=3 * len(pivots))
        slot_sides = np.repeat(np.tile(np.arange(3, dtype=np.int8), len(pivots)), sizes)
        for side in range(3):
            order[slots[slot_sides == side]] = rows[row_sides == side]

        depths = (depths[:, None] + [0, _DIGIT_BYTES, 0]).ravel()
        is_unsorted = sizes > 1
        is_unsorted[1::3] &= (pivots & 0xFF) == _DIGIT_BYTES
        slots = slots[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def compute_lcp_array(keys: pa.Array, order: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each pair of adjacent keys in `order`."""
    read_digits = _make_digit_reader(keys)
    lcps = np.zeros(len(order) - 1, np.int64)
    active_pairs = np.arange(len(order) - 1)
    while len(active_pairs):
        left = read_digits(order[active_pairs], lcps[active_pairs])
        right = read_digits(order[active_pairs + 1], lcps[active_pairs])
        equal_bytes = 8 - np.searchsorted(_BYTE_THRESHOLDS, left ^ right, "right")
        increments = np.minimum(
            equal_bytes, np.minimum(left & 0xFF, right & 0xFF).astype(np.int64)
        )
        lcps[active_pairs] += increments
        active_pairs = active_pairs[increments == _DIGIT_BYTES]
    return lcps


def _make_digit_reader(
    keys: pa.Array,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    data, offsets = arrays.flatten_bytes(keys)
    uint64_view = np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=1)

    def read_digits(rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        positions = offsets[rows] + depths
        counts = np.minimum(offsets[rows + 1] - positions, _DIGIT_BYTES)
        return uint64_view[positions] & _LEADING_BYTE_MASKS[counts] | counts.view(
            np.uint64
        )

    return read_digits


def _compute_salts(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return a salt per suffix that is stable across task retries but varies by partition."""
    salts = arrays.byte_lengths(suffixes["key"]) + (
        TaskContext.get().partitionId() << 32
    )
    for name in ("id_hash", "text_hash", "position"):
        salts = arrays.mix64(salts + suffixes[name].to_numpy()).view(np.int64)
    return salts & (2**63 - 1)


def _subset_lcp(lcps: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Return the LCP array of the selected entries, which must include the last entry."""
    return np.minimum.reduceat(lcps, np.flatnonzero(keep_mask)[:-1])


def _sort_bucket(
    bucket_id: int, suffixes: pa.RecordBatch, min_lcp: int, min_match_bytes: int
) -> pa.RecordBatch:
    order = multikey_quicksort(suffixes["key"])
    lcps = compute_lcp_array(suffixes["key"], order)
    # Always keep the first and last suffixes, as their LCPs with other buckets are not known yet.
    sentinel_lcp = max(min_lcp, min_match_bytes)
    max_lcps = np.maximum(
        np.append(lcps, sentinel_lcp), np.insert(lcps, 0, sentinel_lcp)
    )
    keep_mask = max_lcps >= np.maximum(
        min_lcp, min_match_bytes - arrays.byte_lengths(suffixes["before"])[order]
    )
    suffixes = suffixes.take(order[keep_mask])
    lcps = _subset_lcp(lcps, keep_mask)
    payload = serialize_batch(
        suffixes.append_column("shared", pa.array(np.append(lcps, 0)))
    )
    return pa.record_batch(
        {
            "bucket": pa.array([bucket_id], pa.int32()),
            "suffixes": [payload],
            "first_key": [suffixes["key"][0].as_py()],
            "last_key": [suffixes["key"][-1].as_py()],
            "with_first": [arrays.distinct(np.minimum.accumulate(lcps))],
            "with_last": [arrays.distinct(np.minimum.accumulate(lcps[::-1]))],
        }
    )


def _compute_boundary_lcps(buckets_df: DataFrame) -> DataFrame:
    """Compute the LCPs of each bucket's boundary suffixes with `earlier` and `later` buckets."""
    bounds = sorted(buckets_df.drop("suffixes").collect())
    boundary_lcps = [
        len(os.path.commonprefix([a.last_key, b.first_key]))
        for a, b in pairwise(bounds)
    ]
    earlier_lcps = _propagate_lcps(boundary_lcps, [row.with_last for row in bounds])
    later_lcps = _propagate_lcps(
        boundary_lcps[::-1], [row.with_first for row in bounds[::-1]]
    )[::-1]
    columns = {
        "bucket": [row.bucket for row in bounds],
        "earlier": earlier_lcps,
        "later": later_lcps,
    }
    table = pa.table({name: values[: len(bounds)] for name, values in columns.items()})
    schema = "bucket int, earlier array<long>, later array<long>"
    return buckets_df.sparkSession.createDataFrame(table, schema)


def _propagate_lcps(
    boundary_lcps: list[int], trailing_lcps: list[list[int]]
) -> list[list[int]]:
    """Return the distinct LCPs of each bucket's leading suffix with all before it in scan order."""
    propagated_lcps = [[0]]
    for boundary_lcp, lengths in zip(boundary_lcps, trailing_lcps):
        bucket_lcps = {boundary_lcp, *(min(length, boundary_lcp) for length in lengths)}
        min_lcp = min(bucket_lcps)
        propagated_lcps.append(
            sorted(
                bucket_lcps | {min(length, min_lcp) for length in propagated_lcps[-1]}
            )
        )
    return propagated_lcps
