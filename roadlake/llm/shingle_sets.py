"""Per-document sets of word shingles, ordered by document frequency."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm import arrays, lookups
from roadlake.llm.parcels import deliver
from roadlake.llm.words import word_hashes
from roadlake.workspace import Store, scratch_tables

_SET_SCHEMA = "node long, size long, digest binary, shingles binary, rarity binary, prefix array<long>"
_ROW_BITS = 55


class _ShingleSets(NamedTuple):
    """A batch's sorted distinct `hashes`, each set's `members` as indices into them, and set `sizes`."""

    hashes: np.ndarray
    members: np.ndarray
    sizes: np.ndarray


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix length for prefix filtering.

    Under any global ordering, a prefix of this length shares a shingle with every similar set.
    """
    return sizes + (-sizes * threshold.numerator) // threshold.denominator + 1


def build_ordered_sets(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int,
    store_output: Store,
) -> DataFrame:
    """Build and store a shingle set for each `id` and `text`, pruning shingles that cannot match.

    `size` and `digest` describe the full set. `shingles` holds the 64-bit hashes of shingles shared
    with another document, rarest first. `rarity` holds the log2 of their document frequencies, and
    `prefix` holds those within the set's prefix. A set whose prefix has no shared shingles cannot
    be similar to another set, so none of its shingles are stored. Rows with a smaller fraction of
    unique shingles get a lower `node`.
    """
    with scratch_tables() as store:
        blocks = store(lookups.pack_into_blocks(texts, block_bytes), "text-blocks")
        n_shards = lookups.required_shard_count(
            blocks.agg(F.sum("bytes")).first()[0], block_bytes
        )

        def build_requests(block_id: int, rows: pa.RecordBatch) -> pa.RecordBatch:
            sets = _build_shingle_sets(rows["text"], width)
            return lookups.pack_shard_messages(
                sets.hashes, n_shards, np.bincount(sets.members), block=block_id
            )

        requests = lookups.map_blocks(blocks, build_requests)
        responses = store(
            deliver(
                requests, "shard", n_shards, _count_frequencies, lookups.MESSAGE_SCHEMA
            ),
            "rarity",
        )
        sort_shingles = partial(_order_by_frequency, width=width, threshold=threshold)
        sets = lookups.join_responses(
            blocks, responses, sort_shingles, texts.schema["id"], _SET_SCHEMA
        )
        return store_output(sets, "shingle-sets")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order and the shingle count per text."""
    words, lengths = word_hashes(texts)
    # Pad short texts to `width` so that the whole text forms one shingle.
    padded_lengths = np.maximum(lengths, width)
    starts = arrays.sizes_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[arrays.concat_ranges(starts, lengths)] = words

    hashes = padded
    for shift in range(1, width):
        hashes = arrays.mix64(hashes[:-1]) + padded[shift:]
    counts = (padded_lengths - width + 1) * (lengths > 0)
    return hashes[arrays.concat_ranges(starts, counts)], counts


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    shingles, counts = _hash_shingles(texts, width)
    hashes, inverse = np.unique_inverse(shingles)
    pairs = arrays.distinct(arrays.sizes_to_run_ids(counts) << 32 | inverse)
    return _ShingleSets(
        hashes, pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(texts))
    )


def _count_frequencies(shard: int, parcels: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    requests = {
        message["block"]: lookups.unpack_message(message, 1) for message in parcels
    }
    hashes, counts = lookups.totals(requests.values())
    responses = (
        (block_id, counts[np.searchsorted(hashes, request[0])])
        for block_id, request in requests.items()
    )
    yield lookups.pack_responses(shard, responses)


def _order_by_frequency(
    rows: pa.RecordBatch, frequencies: np.ndarray, width: int, threshold: Fraction
) -> dict:
    hashes, members, sizes = _build_shingle_sets(rows["text"], width)
    shingles = hashes[members]
    doc_freq = frequencies[members]
    row_indices = arrays.sizes_to_run_ids(sizes)
    checksums = [
        arrays.reduce_runs(np.add, arrays.mix64(part), sizes)
        for part in (shingles, ~shingles)
    ]

    n_unique = np.bincount(row_indices[doc_freq == 1], minlength=len(rows))
    shared_prefix_sizes = np.maximum(prefix_lengths(sizes, threshold) - n_unique, 0) * (
        sizes > 0
    )
    shared = np.flatnonzero((doc_freq > 1) & (shared_prefix_sizes[row_indices] > 0))
    shared = shared[np.lexsort([doc_freq[shared], row_indices[shared]])]
    offsets = arrays.sizes_to_offsets((sizes - n_unique) * (shared_prefix_sizes > 0))

    def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return arrays.unflatten_bytes(values, offsets * values.itemsize).cast(
            pa.binary()
        )

    prefix = shingles[shared[arrays.concat_ranges(offsets[:-1], shared_prefix_sizes)]]
    uniqueness_bucket = np.minimum(255, 1024 * n_unique // np.maximum(sizes, 1))
    return {
        "node": uniqueness_bucket << _ROW_BITS | rows["row"].to_numpy(),
        "size": sizes,
        "digest": to_binary_array(
            np.column_stack(checksums), 2 * np.arange(len(rows) + 1)
        ),
        "shingles": to_binary_array(shingles[shared], offsets),
        "rarity": to_binary_array(np.log2(doc_freq[shared]).astype(np.uint8), offsets),
        "prefix": arrays.to_list_array(prefix.view(np.int64), shared_prefix_sizes),
    }
