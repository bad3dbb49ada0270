"""Compressed shuffle messages that pack a task's data for one target partition into a single row.

The time and space overhead of a shuffled row exceeds the cost of the hash or short string it holds,
so operators that shuffle one item per word of the corpus batch their items into messages.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from roadlake.llm.arrays import iter_and_release_memory


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch of any schema to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 1)


def deserialize_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by `serialize_batch`."""
    return pa.ipc.open_stream(zstandard.decompress(payload)).read_next_batch()


def pack_integers(*columns: np.ndarray) -> bytes:
    """Pack equal-length columns of non-negative integers so that unused high bytes compress away."""
    byte_planes = [
        column.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for column in columns
    ]
    return zstandard.compress(b"".join(byte_planes), 1)


def unpack_integers(payload: bytes, n_columns: int) -> np.ndarray:
    """Unpack the output of `pack_integers` into an array with one row per packed column."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        n_columns, 8, -1
    )
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]


def deliver(
    messages: DataFrame,
    partition_column: str,
    n_partitions: int,
    handler: Callable[[int, Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: str,
    order_by: str | None = None,
) -> DataFrame:
    """Repartition messages and stream each partition's rows through `handler` in its own task.

    `partition_column` holds the target partition id, from 0 to `n_partitions` - 1.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for partition_id, partition_rows in groupby(rows, itemgetter(partition_column)):
            yield from iter_and_release_memory(handler(partition_id, partition_rows))

    partitioned = messages.repartitionById(n_partitions, partition_column)
    if order_by:
        partitioned = partitioned.sortWithinPartitions(order_by)
    return partitioned.mapInArrow(process_partition, schema)
