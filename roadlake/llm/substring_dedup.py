"""Exact substring deduplication with a sparse suffix array.

Sorting the suffix at every byte would shuffle the corpus hundreds of times. Instead, each window of
the minimum length selects an anchor (minimizer), the position with the smallest hash. Identical
windows select the same offset and adjacent windows usually share an anchor, so a small number of
suffixes covers all windows.

1. Sort the suffixes at the anchors. This gives each suffix's longest common prefix (LCP) lengths
   with the other suffixes, which are the candidate end positions of a repeat covering the anchor.
2. Read the text backwards from each candidate end and sort these reversed suffixes. The LCP with
   an adjacent suffix is now a complete repeat, from its end to its start.

The same two sorts find shorter repeats that reach a minimum word count: word n-grams are also
treated as windows and select their anchors with the same hashes.

Hashes are only used to select anchors. Every repeat is verified by comparing its bytes.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, octet_length

from roadlake.functions.columns import ColumnOrName, as_column
from roadlake.llm import arrays
from roadlake.llm.spans import (
    ROW_KEY,
    SPANS_TYPE,
    join_results,
    total_span_length,
    merge_spans,
    row_key,
)
from roadlake.llm.suffix_sort import (
    SUFFIX_SCHEMA,
    Batches,
    Bucket,
    compute_lcp_array,
    read_buckets,
    sort_suffixes,
)
from roadlake.workspace import materialize, scratch_tables

_SLICE_BYTES = 2**18
_SUFFIXES_PER_BATCH = 8192
_SPAN_SCHEMA = "id_hash long, text_hash long, start long, end long"

# Each reversed suffix is prefixed with its distance from its anchor. Two anchors in one text can
# produce the same end position, which must not be reported as a repeat.
_TAG_BYTES = 4


class _PassageThreshold(NamedTuple):
    """Minimum size of a passage: at least `min_bytes` bytes or `min_words` words."""

    min_bytes: int
    min_words: int

    @property
    def shortest(self) -> int:
        """Minimum possible length of a passage in bytes."""
        return min(self.min_bytes, 2 * self.min_words - 1)

    @property
    def margin(self) -> int:
        """Minimum distance from an anchor to its window's end, and so a repeat's minimum LCP."""
        return min(-(-self.min_bytes // 6), self.min_words)

    def fits(self, candidate: bytes) -> bool:
        """Return whether the string, forward or reversed, meets the byte or word threshold."""
        return (
            len(candidate) >= self.min_bytes or len(candidate.split()) >= self.min_words
        )


def find_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 400,
    flag_words: int | None = None,
    bucket_bytes: int = 2**24,
) -> DataFrame:
    """Find all bytes covered by a repeated substring of at least `min_bytes` UTF-8 bytes.

    Occurrences may be in the same text and may overlap, but never span two texts. All occurrences
    are marked, including the first. Each task sorts about `bucket_bytes` of suffixes.

    Adds `n_bytes`, the maximal repeated byte ranges as `repeated_spans`, and their total length as
    `n_removed`, replacing existing columns with these names. Null text is treated as empty. Each
    row is a separate text even if its id is null or duplicated, so duplicate rows count as repeats.

    If `flag_words` is set, also adds `flagged_spans` and their total length `n_flagged`. These
    cover the same bytes plus every shorter repeated substring with at least `flag_words` words.
    The substring is split on ASCII whitespace, so its first and last words may be partial.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if flag_words is not None and flag_words < 2:
        raise ValueError("flag_words must be at least 2")
    passage = _PassageThreshold(min_bytes, flag_words or min_bytes)
    min_length = passage.shortest
    margin = passage.margin
    key = row_key(id_column, text_column)
    text = as_column(text_column).cast("string")
    texts_df = documents.select(*key, text.alias("text")).filter(
        octet_length("text") >= min_length
    )
    bucket_size = max(1, bucket_bytes // (min_bytes + 64))

    with scratch_tables() as store:
        extract_anchored = partial(_extract_anchored_suffixes, passage=passage)
        forward_df = sort_suffixes(
            texts_df, extract_anchored, margin, min_length, bucket_size, store
        )
        extract_reversed = partial(_extract_reversed_suffixes, passage=passage)
        reversed_df = sort_suffixes(
            forward_df,
            extract_reversed,
            margin,
            _TAG_BYTES + min_length,
            bucket_size,
            store,
        )
        spans_df = forward_df.mapInArrow(_find_duplicate_spans, _SPAN_SCHEMA).union(
            reversed_df.mapInArrow(
                partial(_find_repeat_spans, passage=passage), _SPAN_SCHEMA
            )
        )
        if flag_words:
            merged_df = _merge_removed_and_flagged_spans(
                store(spans_df, "spans"), min_bytes
            )
        else:
            merged_df = merge_spans(spans_df).withColumnRenamed(
                "spans", "repeated_spans"
            )
        repeats_df = materialize(merged_df, "repeats")

    n_bytes = coalesce(octet_length(text), lit(0)).cast("long")
    defaults = dict.fromkeys(
        repeats_df.drop(*ROW_KEY).columns, array().cast(SPANS_TYPE)
    )
    result_df = join_results(
        documents, key, repeats_df, defaults, before={"n_bytes": n_bytes}
    )
    result_df = result_df.withColumn("n_removed", total_span_length("repeated_spans"))
    return (
        result_df.withColumn("n_flagged", total_span_length("flagged_spans"))
        if flag_words
        else result_df
    )


def remove_spans_from_bytes(
    text: ColumnOrName, spans: ColumnOrName = "repeated_spans"
) -> Column:
    """Return the text's UTF-8 bytes with the spans removed. Null text gives empty bytes."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(segments) for segments in _split_around_spans(texts, span_lists)],
            pa.binary(),
        )

    return arrow_udf(remove_spans, "binary")(
        as_column(text).cast("binary"), as_column(spans)
    )


def remove_spans_from_text(
    text: ColumnOrName, spans: ColumnOrName = "repeated_spans"
) -> Column:
    """Remove the spans and any partially covered characters from the text, preserving nulls."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _split_around_spans(texts, span_lists)
        ]
        return pa.array(
            cleaned_texts, pa.string(), mask=texts.is_null().to_numpy(False)
        )

    remove_spans_udf = arrow_udf(remove_spans, "string").asNondeterministic()
    return remove_spans_udf(as_column(text).cast("binary"), as_column(spans))


def _split_around_spans(texts: pa.Array, span_lists: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.fill_null(b""), span_lists.to_pylist()):
        text = text.as_py()
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _merge_removed_and_flagged_spans(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Merge spans, checking length first so adjacent short repeats don't count as a long one."""
    long_spans_df = spans.filter(col("end") - col("start") >= min_bytes)
    removed_df = merge_spans(long_spans_df).withColumnRenamed("spans", "repeated_spans")
    flagged_df = merge_spans(spans).withColumnRenamed("spans", "flagged_spans")
    return removed_df.join(flagged_df, ROW_KEY, "right")


def _extract_anchored_suffixes(batches: Batches, passage: _PassageThreshold) -> Batches:
    """Yield the suffix at each anchor, with the left and right context its windows cover."""
    for batch in arrays.rebatch_by_text_size(
        _limit_to_two_copies(batches), _SLICE_BYTES
    ):
        data, offsets = arrays.flatten_bytes(batch["text"])
        raw_bytes = data.tobytes()
        for slice_start in range(0, len(data) - passage.margin + 1, _SLICE_BYTES):
            anchor_ranges = _find_anchors(data, offsets, slice_start, passage)
            for chunk_start in range(0, anchor_ranges.shape[1], _SUFFIXES_PER_BATCH):
                rows, starts, anchors, ends = anchor_ranges[
                    :, chunk_start : chunk_start + _SUFFIXES_PER_BATCH
                ]
                left_contexts = [
                    raw_bytes[a:b] for a, b in zip(starts.tolist(), anchors.tolist())
                ]
                keys = [raw_bytes[a:b] for a, b in zip(anchors.tolist(), ends.tolist())]
                row_keys = batch.select(ROW_KEY).take(rows).columns
                suffixes = pa.record_batch(
                    [*row_keys, anchors - offsets[rows], left_contexts, keys],
                    SUFFIX_SCHEMA,
                )
                window_sizes = np.minimum(ends - starts, passage.min_bytes)
                yield _downsample_periodic_suffixes(
                    suffixes, starts // np.maximum(1, window_sizes // 2)
                )


def _limit_to_two_copies(batches: Batches) -> Batches:
    """Keep up to two copies of a row, enough to detect it; the rest get spans by join key."""
    key_counts = Counter()
    for batch in batches:
        keep_mask = np.empty(len(batch), bool)
        for row, key in enumerate(zip(*(batch[name].to_pylist() for name in ROW_KEY))):
            key_counts[key] += 1
            keep_mask[row] = key_counts[key] <= 2
        yield batch if keep_mask.all() else batch.filter(keep_mask)


def _downsample_periodic_suffixes(
    suffixes: pa.RecordBatch, half_window_ids: np.ndarray
) -> pa.RecordBatch:
    """Downsample runs of identical suffixes in periodic text; one per half window covers a run."""
    left_contexts = suffixes["before"]
    keys = suffixes["key"]
    is_duplicate = pc.and_(
        pc.equal(left_contexts[1:], left_contexts[:-1]), pc.equal(keys[1:], keys[:-1])
    ).to_numpy(False)
    is_duplicate = np.pad(is_duplicate & (np.diff(half_window_ids) == 0), 1)
    return suffixes.filter(~(is_duplicate[:-1] & is_duplicate[1:]))


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, first: int, passage: _PassageThreshold
) -> np.ndarray:
    """Return (row, start, anchor, end) for the combined windows of each anchor in a slice."""
    # Emit each anchor only once, or its surrounding text would match itself as a repeat.
    chunk_start = max(0, first - passage.min_bytes)
    chunk = data[chunk_start : first + _SLICE_BYTES + passage.min_bytes]
    boundaries = arrays.distinct(np.clip(offsets - chunk_start, 0, len(chunk)))
    windows = chunk_start + _find_anchored_windows(chunk, boundaries, passage)
    starts, anchors, ends = windows.take(np.argsort(windows[1], kind="stable"), axis=1)
    run_starts = arrays.run_starts(anchors)
    starts = np.minimum.reduceat(starts, run_starts)
    ends = np.maximum.reduceat(ends, run_starts)
    anchors = anchors[run_starts]
    rows = np.searchsorted(offsets, anchors, "right") - 1
    in_slice = (anchors >= first) & (anchors < first + _SLICE_BYTES)
    return np.stack([rows, starts, anchors, ends])[:, in_slice]


def _find_anchored_windows(
    chunk: np.ndarray, boundaries: np.ndarray, passage: _PassageThreshold
) -> np.ndarray:
    """Return (start, anchor, end) per word window and per run of byte windows sharing an anchor."""
    min_bytes = passage.min_bytes
    margin = passage.margin
    ngrams = np.ndarray(
        len(chunk) - margin + 1, "<u8", np.pad(chunk, (0, 8)), strides=1
    )
    hashes = arrays.mix64(ngrams << np.uint64(8 * max(0, 8 - margin))) << 32
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    word_starts, core_starts, core_ends, word_ends = _find_word_windows(
        chunk, boundaries, passage
    )
    byte_minima, word_minima = _sliding_window_minima(
        hashes, min_bytes - margin + 1, core_starts, core_ends - margin + 1
    )

    split_points = np.concatenate([boundaries, boundaries[1:] - min_bytes + 1])
    split_points = split_points[(split_points > 0) & (split_points < len(byte_minima))]
    starts = arrays.distinct(
        np.concatenate([arrays.run_starts(byte_minima), split_points])
    )
    ends = np.append(starts, len(byte_minima))[1:] + min_bytes - 1
    within_text = ends <= boundaries[np.searchsorted(boundaries, starts, "right")]
    starts = starts[within_text]
    ends = ends[within_text]
    anchors = (np.append(byte_minima[starts], word_minima) & 0xFFFFFFFF).astype(
        np.int64
    )
    return np.stack(
        [np.append(starts, word_starts), anchors, np.append(ends, word_ends)]
    )


def _find_word_windows(
    chunk: np.ndarray, boundaries: np.ndarray, passage: _PassageThreshold
) -> list[np.ndarray]:
    """Return (start, core start, core end, end) for each window of `min_words` words in a text.

    The core runs from the first word's last byte to the last word's first byte. It contains the
    anchor and is part of every substring with these words. Substrings of `min_bytes` or more are
    handled by the byte windows.
    """
    min_bytes, min_words = passage
    if passage.shortest == min_bytes:
        return [np.zeros(0, np.int64)] * 4
    is_word_byte = (chunk != ord(" ")) & ((chunk < ord("\t")) | (chunk > ord("\r")))
    same_word = np.pad(is_word_byte[:-1] & is_word_byte[1:], 1)
    same_word[boundaries] = False
    first_offsets = np.flatnonzero(is_word_byte & ~same_word[:-1])
    last_offsets = np.flatnonzero(is_word_byte & ~same_word[1:])
    core_ends = first_offsets[min_words - 1 :] + 1
    core_starts = last_offsets[: len(core_ends)]

    boundary_indices = np.searchsorted(boundaries, core_starts, "right")
    starts = np.maximum(
        np.append(0, core_starts + 1)[:-1], boundaries[boundary_indices - 1]
    )
    ends = np.minimum(
        np.append(first_offsets, len(chunk))[min_words:], boundaries[boundary_indices]
    )
    is_valid = (core_ends <= ends) & (core_ends - core_starts < min_bytes)
    starts, ends = np.maximum(starts, core_ends - min_bytes), np.minimum(
        ends, core_starts + min_bytes
    )
    return [positions[is_valid] for positions in (starts, core_starts, core_ends, ends)]


def _sliding_window_minima(
    values: np.ndarray, width: int, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each window of `width` values and of each given narrower range."""
    current_width = 1
    sizes = ends - starts
    range_minima = np.empty(len(starts), values.dtype)
    while current_width < width:
        indices = np.flatnonzero((sizes >= current_width) & (sizes < 2 * current_width))
        range_minima[indices] = np.minimum(
            values[starts[indices]], values[ends[indices] - current_width]
        )
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values, range_minima


def _flag_duplicate_suffixes(suffixes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of duplicates by left context and key: all copies, and all but the first."""
    context_ids, key_ids = (
        suffixes[name].dictionary_encode().indices for name in ("before", "key")
    )
    composite_keys = (
        context_ids.to_numpy().astype(np.int64) * len(suffixes) + key_ids.to_numpy()
    )
    _, first_indices, group_ids, counts = np.unique_all(composite_keys)
    return counts[group_ids] > 1, first_indices[group_ids] != np.arange(len(suffixes))


def _group_by_lcp(bucket: Bucket, min_lcp: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each LCP length with the indices of suffixes sharing exactly that LCP with another."""
    for length in arrays.distinct(bucket.shared[bucket.shared >= min_lcp]).tolist():
        group_ids = arrays.sizes_to_offsets(bucket.shared < length)
        has_exact_lcp = np.zeros(len(group_ids), bool)
        has_exact_lcp[group_ids[1:][bucket.shared == length]] = True
        yield length, np.flatnonzero(has_exact_lcp[group_ids[bucket.entries]])


def _lcp_with_same_left_context(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return each sorted suffix's LCP with the previous suffix that has the same left context."""
    context_ids = suffixes["before"].dictionary_encode().indices.to_numpy()
    order = np.argsort(context_ids, kind="stable")
    lcps = np.zeros(len(suffixes), np.int64)
    lcps[order[1:]] = compute_lcp_array(suffixes["key"], order) * (
        np.diff(context_ids[order]) == 0
    )
    return lcps


def _extract_reversed_suffixes(batches: Batches, passage: _PassageThreshold) -> Batches:
    """Yield a reversed suffix for each candidate end position of a sufficiently long repeat."""
    for bucket in read_buckets(batches):
        bucket = bucket.without(_flag_duplicate_suffixes(bucket.suffixes)[1])
        suffixes = bucket.suffixes
        left_contexts, keys = (
            suffixes[name].to_numpy(False) for name in ("before", "key")
        )
        left_lengths = arrays.byte_lengths(suffixes["before"])
        positions = suffixes["position"].to_numpy()
        # Skip lengths covered by an earlier suffix with the same left context (common in periodic text).
        min_lengths = np.maximum(
            passage.shortest - left_lengths, _lcp_with_same_left_context(suffixes)
        )
        for length, rows in _group_by_lcp(bucket, passage.margin):
            rows = rows[length >= min_lengths[rows]]
            candidates = [
                context + key[:length]
                for context, key in zip(left_contexts[rows], keys[rows])
            ]
            is_passage, tag = list(map(passage.fits, candidates)), length.to_bytes(
                _TAG_BYTES, "big"
            )
            rows, reversed_keys = rows[is_passage], [
                tag + candidate[::-1] for candidate in compress(candidates, is_passage)
            ]
            row_keys = suffixes.select(ROW_KEY).take(rows).columns
            columns = [
                *row_keys,
                positions[rows] + length,
                [b""] * len(rows),
                reversed_keys,
            ]
            yield pa.record_batch(columns, SUFFIX_SCHEMA)


def _find_duplicate_spans(batches: Batches) -> Batches:
    """Yield spans covering all windows of duplicate suffixes, which don't need the second sort."""
    for bucket in read_buckets(batches):
        duplicates = bucket.suffixes.filter(
            _flag_duplicate_suffixes(bucket.suffixes)[0]
        )
        left_lengths, right_lengths = (
            arrays.byte_lengths(duplicates[name]) for name in ("before", "key")
        )
        yield _build_span_batch(duplicates, left_lengths, right_lengths)


def _find_repeat_spans(batches: Batches, passage: _PassageThreshold) -> Batches:
    for suffixes, entries, lcps in read_buckets(batches):
        lengths = np.maximum(lcps[entries - 1], lcps[entries]) - _TAG_BYTES
        is_repeat = lengths >= passage.min_bytes
        short_rows = np.flatnonzero(~is_repeat & (lengths >= passage.shortest))
        for row, key in zip(short_rows, suffixes["key"].take(short_rows).to_pylist()):
            is_repeat[row] = passage.fits(key[_TAG_BYTES : _TAG_BYTES + lengths[row]])
        yield _build_span_batch(suffixes.filter(is_repeat), lengths[is_repeat], 0)


def _build_span_batch(
    suffixes: pa.RecordBatch, left_lengths: np.ndarray, right_lengths: np.ndarray | int
) -> pa.RecordBatch:
    positions = suffixes["position"].to_numpy()
    columns = [
        *suffixes.select(ROW_KEY).columns,
        positions - left_lengths,
        positions + right_lengths,
    ]
    return pa.record_batch(columns, [*ROW_KEY, "start", "end"])
