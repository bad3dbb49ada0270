"""Sharded lookup of a value for every hash in a corpus, for tables too large to broadcast.

The table is sharded by hash range, and the corpus is stored in blocks of texts. Each block sends
its distinct hashes to their shards, so a frequent hash costs only one entry per block. Responses
are returned in request order and joined back to their block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from roadlake.llm import arrays
from roadlake.llm.parcels import (
    serialize_batch,
    pack_integers,
    deserialize_batch,
    unpack_integers,
)

MESSAGE_SCHEMA = "shard int, block long, parcel binary"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int64(), "parcel": pa.binary()}
)
_ENTRIES_PER_BATCH = 2**21


def pack_into_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Add a `row` id and serialize the rows into blocks of about `block_bytes` of `text`.

    Returns `block`, its size in `bytes` and its `rows`. Materialize the result to keep ids stable.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_text_size(batches, block_bytes):
            packed = {"bytes": [block.nbytes], "rows": [serialize_batch(block)]}
            yield pa.record_batch({"block": block["row"][:1], **packed})
        arrays.release_memory()

    with_row_ids = df.withColumn("row", monotonically_increasing_id())
    return with_row_ids.mapInArrow(
        pack_partition, "block long, bytes long, rows binary"
    )


def required_shard_count(total_bytes: int | None, block_bytes: int) -> int:
    """Return the shard count at which each shard receives about as much data as one block sends."""
    return max(1, math.ceil((total_bytes or 0) / block_bytes))


def split_by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted hashes, yielding each non-empty shard's id and slice of `keys`."""
    shard_ids = (keys >> 32) * np.uint64(shards) >> 32
    for start, end in pairwise([*arrays.run_starts(shard_ids).tolist(), len(keys)]):
        yield int(shard_ids[start]), slice(start, end)


def pack_shard_messages(
    keys: np.ndarray, shards: int, *values: np.ndarray, block: int = 0
) -> pa.RecordBatch:
    """Encode sorted hashes and optional values as one `MESSAGE_SCHEMA` row per target shard."""
    shard_ids, payloads = [], []
    for shard, key_slice in split_by_shard(keys, shards):
        deltas = np.diff(keys[key_slice], prepend=np.uint64(0))
        shard_ids.append(shard)
        payloads.append(
            pack_integers(deltas, *(column[key_slice] for column in values))
        )
    return pa.record_batch(
        [shard_ids, [block] * len(payloads), payloads], _MESSAGE_ARROW_SCHEMA
    )


def unpack_message(message: dict, n_value_columns: int) -> np.ndarray:
    """Decode a `MESSAGE_SCHEMA` row into an array: a row of hashes, then one per value column."""
    entries = unpack_integers(message["parcel"], 1 + n_value_columns)
    return np.vstack([np.cumsum(entries[0]), entries[1:]])


def totals(messages: Iterable[np.ndarray]) -> np.ndarray:
    """Merge decoded messages into sorted distinct hashes, summing the first value column."""

    def merge_buffer(buffer: list[np.ndarray]) -> np.ndarray:
        entries = np.hstack(buffer)
        buffer.clear()
        order = np.argsort(entries[0])
        starts = arrays.run_starts(entries[0, order])
        sums = np.add.reduceat(entries[1, order], starts)
        entries = entries.take(order[starts], axis=1)
        entries[1] = sums
        return entries

    buffer, n_pending = [], 0
    for message in messages:
        buffer.append(message)
        n_pending += message.shape[1]
        if n_pending >= max(_ENTRIES_PER_BATCH, buffer[0].shape[1]):
            buffer, n_pending = [merge_buffer(buffer)], 0
    return merge_buffer(buffer)


def map_blocks(
    blocks: DataFrame, build_requests: Callable[[int, pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply `build_requests` to each block's id and rows, returning `MESSAGE_SCHEMA` rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(batch["block"], batch["rows"]):
                yield build_requests(block_id.as_py(), deserialize_batch(rows.as_py()))
        arrays.release_memory()

    return blocks.select("block", "rows").mapInArrow(map_partition, MESSAGE_SCHEMA)


def pack_responses(
    shard: int, responses: Iterable[tuple[int, np.ndarray]]
) -> pa.RecordBatch:
    """Encode a shard's responses as `MESSAGE_SCHEMA` rows keyed by the requesting block."""
    rows = [
        {"shard": shard, "block": block_id, "parcel": pack_integers(values)}
        for block_id, values in responses
    ]
    return pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def join_responses(
    blocks: DataFrame,
    responses: DataFrame,
    compute_columns: Callable[[pa.RecordBatch, np.ndarray], dict],
    passthrough_field: StructField,
    schema: str,
) -> DataFrame:
    """Join responses to their blocks; return `passthrough_field` and the `compute_columns` output."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        rows = deserialize_batch(block["rows"][0].as_py())
        payloads = block_responses.sort_by("shard")["parcel"].to_pylist()
        values = [
            np.zeros(0, np.uint64),
            *(unpack_integers(payload, 1)[0] for payload in payloads),
        ]
        new_columns = compute_columns(rows, np.concatenate(values).view(np.int64))
        arrays.release_memory()
        return pa.table(
            {passthrough_field.name: rows[passthrough_field.name], **new_columns}
        )

    # Use more partitions than blocks to limit skew from several blocks hashing to one task.
    n_partitions = 2 * blocks.count() + 1
    left, right = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    output_schema = StructType([passthrough_field, *StructType.fromDDL(schema)])
    return left.cogroup(right).applyInArrow(process_block, output_schema)
