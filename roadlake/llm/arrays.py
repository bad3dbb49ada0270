"""Utilities for text and ragged lists as flat NumPy arrays, and their Arrow UDF integration."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Batch = TypeVar("Batch")

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 64


def iter_and_release_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release unused memory to the operating system.

    Spark reuses Python workers across tasks, so their allocators would otherwise retain it.
    """
    yield from batches
    release_memory()


def release_memory() -> None:
    """Release unused memory from Arrow's default pool and the system allocator used by NumPy."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed(
    rows: DataFrame,
    text: Column,
    schema: str,
    compute: Callable[[pa.Array], dict],
    slice_bytes: int = 2**22,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same names.

    `compute` receives about `slice_bytes` of whole texts per call and returns one array per column.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def compute_slice(texts: pa.Array) -> pa.Array:
        table = pa.table(compute(texts)).select(spark_type.names)
        return table.cast(pa.schema(arrow_type)).to_struct_array().combine_chunks()

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[part] for texts in batches for part in text_slices(texts, slice_bytes)
        )
        return iter_and_release_memory(map(compute_slice, chunks))

    # Nondeterministic so that Spark does not re-evaluate the UDF for a filter on its result.
    compute_udf = arrow_udf(compute_partition, spark_type).asNondeterministic()
    name = unique_column_name(rows, "computed")
    fields = {field: col(name)[field] for field in spark_type.names}
    return (
        rows.withColumn(name, compute_udf(text.cast("string")))
        .withColumns(fields)
        .drop(name)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into slices of about `target_size`, overshooting by less than one item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array of texts into slices of about `target_bytes`."""
    return slices(byte_lengths(texts) + _ROW_BYTES, target_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows with a `text` column into batches of about `target_bytes`."""
    chunk_bytes = max(1, target_bytes // 8)
    chunks = (
        batch[part]
        for batch in batches
        for part in text_slices(batch["text"], chunk_bytes)
    )
    return coalesce_batches(chunks, target_bytes)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, treating null as empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    _, _, data = pa.concat_arrays(
        [texts.cast(pa.large_binary()).fill_null(b"")]
    ).buffers()
    offsets = sizes_to_offsets(byte_lengths(texts))
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, sizes: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce consecutive runs of the given sizes, returning `fill_value` for empty runs."""
    result = np.full((len(sizes), *values.shape[1:]), fill_value, values.dtype)
    result[sizes > 0] = operation.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0]
    )
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[run_starts(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
