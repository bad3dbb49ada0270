"""Build a globally sorted index of web captures with an external merge sort.

Each capture is a CDXJ line, `key timestamp {fields}`, so the index is in byte order. Each task
sorts its input into runs and range-partitions them at sampled splitters. All segments of a range
are shuffled to one task, which merges them with a loser tree. Splitters are whole lines, so a
heavily captured URL is spread across multiple ranges instead of causing skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    regexp_replace,
    rpad,
    split,
    struct,
    to_json,
    xxhash64,
)

from roadlake.llm import arrays
from roadlake.llm.parcels import deliver
from roadlake.llm.splitters import choose_splitters, sampling_step
from roadlake.llm.urls import url_key
from roadlake.operators.joins import join_lookup
from roadlake.workspace import materialize, materialized

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

_LINES_PER_BATCH = 8192


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    nodes on its path to the root are updated, with one comparison each.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run_id: int) -> tuple:
        for item in iterators[run_id]:
            return False, item, run_id
        return True, None, run_id

    winners = [None] * len(iterators) + [
        next_entry(run_id) for run_id in range(len(iterators))
    ]
    losers = [None] * len(iterators)
    for node in range(len(iterators) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_id = winners[1] if iterators else (True, None, 0)
    while not exhausted:
        yield item
        winner = next_entry(run_id)
        node = len(iterators) + run_id
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_id = winner


def build_capture_index(
    records: DataFrame, range_rows: int = 2**18, run_bytes: int = 2**25
) -> DataFrame:
    """Sort the records from `read_warc` by URL key and timestamp, and number each URL's captures.

    Returns `url_key`, the 14-digit `timestamp`, the global `position` and per-key `capture_no`
    (both 1-based), and the CDXJ `line`, followed by the record columns without the payload. Ties
    within a second are broken by the full line. Each task sorts `run_bytes` of lines at a time or
    merges about `range_rows` lines.
    """
    fields = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
    ]
    fields += ["file", "offset", "length"]
    timestamp = rpad(regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0")
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(struct(*fields)))
    with materialized(
        records.select(line.cast("binary").alias("key")), "captures"
    ) as lines:
        sorted_lines = _sort_and_rank(lines, range_rows, run_bytes)

    def get_line_part(index: int) -> Column:
        return split("line", " ", 3)[index]

    captures = sorted_lines.select(
        get_line_part(0).alias("url_key"),
        get_line_part(1).alias("timestamp"),
        "position",
        "line",
        from_json(get_line_part(2), records.select(fields).schema).alias("fields"),
    )
    first_positions = captures.groupBy("url_key").agg(F.min("position").alias("first"))
    capture_no = (col("position") - col("first") + 1).alias("capture_no")
    return join_lookup(captures, first_positions, ["url_key"]).select(
        "url_key", "timestamp", "position", capture_no, "line", "fields.*"
    )


def _sort_and_rank(lines: DataFrame, range_rows: int, run_bytes: int) -> DataFrame:
    """Return each binary `key` (no newlines allowed) as a `line` with its sorted `position`."""
    sample = lines.filter(xxhash64("key") % sampling_step(range_rows) == 0)
    splitters = choose_splitters(sample, range_rows)

    def build_sorted_runs(batches: Batches) -> Batches:
        for batch in arrays.coalesce_batches(batches, run_bytes):
            run = batch["key"].sort().to_numpy(zero_copy_only=False)
            bounds = enumerate(
                pairwise([0, *np.searchsorted(run, splitters), len(run)])
            )
            segments = {
                n: b"\n".join(run[start:end])
                for n, (start, end) in bounds
                if start < end
            }
            compressed = [
                zstandard.compress(segment, 1) for segment in segments.values()
            ]
            yield pa.record_batch(
                {"range": pa.array(list(segments), pa.int32()), "run": compressed}
            )

    def merge_range(range_id: int, rows: Iterator[dict]) -> Batches:
        merged = merge_runs(
            [zstandard.decompress(row["run"]).split(b"\n") for row in rows]
        )
        n_emitted = 0
        while chunk := list(islice(merged, _LINES_PER_BATCH)):
            ranks = n_emitted + 1 + np.arange(len(chunk))
            yield pa.record_batch(
                {"range": [range_id] * len(chunk), "rank": ranks, "line": chunk}
            )
            n_emitted += len(chunk)

    runs = lines.mapInArrow(build_sorted_runs, "range int, run binary")
    ranked = deliver(
        runs,
        "range",
        len(splitters) + 1,
        merge_range,
        "range long, rank long, line binary",
    )
    ranked = materialize(ranked, "capture-index")
    # Only one row per range (one per task), so the unpartitioned window and broadcast are cheap.
    sizes = ranked.groupBy("range").count()
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    with_offsets = ranked.join(
        broadcast(sizes.select("range", offset.alias("before"))), "range"
    )
    position = col("before") + col("rank")
    return with_offsets.select(col("line").cast("string"), position.alias("position"))
