"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by one end token. The model uses
interpolated absolute discounting: each n-gram count is reduced by one, and the mass freed in each
context is assigned to the next lower order. The filter stores the discounted counts and their total
per context. Singleton n-grams are discounted to zero and take no space. The unigram model uses
add-half smoothing over exact token counts and also serves as a baseline.

All training text is counted. The model is a table of shards, each built by one task and sized to
its contents. Small models are broadcast; for larger ones, lookup keys are shuffled to the shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from roadlake.functions.columns import as_column
from roadlake.llm import arrays, bloom, lookups
from roadlake.llm.parcels import deliver
from roadlake.llm.words import word_hashes
from roadlake.workspace import materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]

# Unigram keys are even. Keys of higher-order n-grams and context totals are odd.
_START, _END = np.uint64(0), np.uint64(2)
_SHARD_SCHEMA = "shard int, bits binary, tokens binary, counts binary, n_tokens long, n_distinct long"
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# N-grams use up to 50 times the memory of their text, in addition to any broadcast model.
_SLICE_BYTES = 2**20


class Statistics(NamedTuple):
    """The model's `order`, count quantization `base`, and total and distinct training token counts."""

    order: int
    base: float
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: its materialized `shards`, number of key ranges, and in-memory size."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    statistics: Statistics


def fit_ngram_model(
    training: DataFrame,
    *,
    text_column: str = "text",
    order: int = 3,
    base: float = 1.5,
    bits_per_entry: int = 16,
    block_bytes: int = 2**23,
) -> NgramModel:
    """Fit an n-gram model on all rows, including duplicates. Null texts are treated as empty.

    Counts are quantized to powers of `base`. With 16 `bits_per_entry`, the error rate is about one
    in 200 probes. Each task processes about `block_bytes` of text at a time.
    """
    if order < 1 or base <= 1:
        raise ValueError("order must be positive and base above 1")
    texts = training.select(as_column(text_column).cast("string").alias("text"))
    n_reducers = lookups.required_shard_count(
        texts.agg(F.sum(octet_length("text"))).first()[0], block_bytes
    )
    n_shards = math.ceil(n_reducers / 4)

    with scratch_tables() as store:
        count_dfs = []
        for length in range(1, order + 1):
            count = partial(
                _count_ngrams, length=length, shards=n_reducers, block_bytes=block_bytes
            )
            aggregate = partial(_aggregate_counts, length=length, shards=n_shards)
            partial_counts = texts.mapInArrow(count, lookups.MESSAGE_SCHEMA)
            total_counts = deliver(
                partial_counts, "shard", n_reducers, aggregate, lookups.MESSAGE_SCHEMA
            )
            count_dfs.append(store(total_counts, "counts"))
        build = partial(_build_shard, base=base, bits_per_entry=bits_per_entry)
        shards_df = deliver(
            reduce(DataFrame.union, count_dfs), "shard", n_shards, build, _SHARD_SCHEMA
        )
        shards = materialize(shards_df, "language-model")

    size = F.length("bits") + F.length("tokens") + F.length("counts")
    sums = shards.agg(
        *(F.sum(column) for column in (size, "n_tokens", "n_distinct"))
    ).first()
    n_bytes, n_tokens, n_distinct = (value or 0 for value in sums)
    return NgramModel(
        shards, n_shards, n_bytes, Statistics(order, base, n_tokens, n_distinct)
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 160 * 2**20,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Score each full text with the n-gram model.

    Models up to `broadcast_bytes` are broadcast. For larger models, lookups are shuffled in batches
    covering about `block_bytes` of text. Both strategies produce the same result.

    Returns one row per input row with its id, `n_tokens`, the number of in-vocabulary tokens
    (`n_known`), and the log10 probability under the baseline (`base_score`) and the model (`score`).
    Null texts are treated as empty and contain only the end token. Ids may be null or duplicated.
    """
    texts = documents.select(
        as_column(id_column).alias("id"),
        as_column(text_column).cast("string").alias("text"),
    )
    if model.n_bytes <= broadcast_bytes:
        return _score_by_broadcast(texts, model).withColumnRenamed("id", id_column)
    return _score_by_shuffle(texts, model, block_bytes).withColumnRenamed(
        "id", id_column
    )


class _Ngrams(NamedTuple):
    """The n-grams of a batch of texts, each prefixed with a start token.

    Attributes:
        keys: For each n-gram length, the key of the n-gram ending at each token.
        totals: For each context length, the key of the total for the context ending at each token.
        depth: The position of each token within its text.
        sizes: The token count of each text, excluding the start token.
    """

    keys: list[np.ndarray]
    totals: list[np.ndarray]
    depth: np.ndarray
    sizes: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _Ngrams:
    words, lengths = word_hashes(texts)
    offsets = arrays.sizes_to_offsets(lengths + 2)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[arrays.concat_ranges(offsets[:-1] + 1, lengths)] = words << 1
    keys, context_keys = [tokens], []
    for _ in range(1, order):
        context_keys.append(arrays.mix64(keys[-1]) | 1)
        keys.append(np.roll(context_keys[-1], 1) + (_last_token_hash(tokens) << 32))
    return _Ngrams(
        keys, context_keys, arrays.concat_ranges(0, lengths + 2), lengths + 1
    )


def _last_token_hash(tokens: np.ndarray) -> np.ndarray:
    """Return the hash that an n-gram's last token adds to the upper 32 bits of its key.

    Subtracting it from those bits recovers the context key.
    """
    return tokens >> 32 | 1


def _count_ngrams(
    batches: Batches, length: int, shards: int, block_bytes: int
) -> Batches:
    for batch in arrays.rebatch_by_text_size(batches, block_bytes):
        yield _count_block(batch["text"], length, shards)


def _count_block(texts: pa.Array, length: int, shards: int) -> pa.RecordBatch:
    chunks = arrays.text_slices(texts, _SLICE_BYTES)
    keys, last_hashes = np.hstack(
        [_extract_ngram_keys(texts[chunk], length) for chunk in chunks]
    )
    indices = np.argsort(keys)
    starts = arrays.run_starts(keys[indices])
    counts = np.diff(starts, append=len(keys))
    indices = indices[starts]
    return lookups.pack_shard_messages(
        keys[indices], shards, counts, last_hashes[indices]
    )


def _extract_ngram_keys(texts: pa.Array, length: int) -> np.ndarray:
    """Return the key and last-token hash (0 for unigrams) of every n-gram of the given length."""
    keys, _, positions, _ = _extract_ngrams(texts, length)
    last_hashes = _last_token_hash(keys[0]) * np.uint64(length > 1)
    return np.stack([keys[-1], last_hashes]).compress(
        positions >= max(1, length - 1), axis=1
    )


def _aggregate_counts(
    _: int, parcels: Iterator[dict], length: int, shards: int
) -> Batches:
    """Yield exact unigram counts, or discounted n-gram counts and partial context totals."""
    aggregated = lookups.totals(
        lookups.unpack_message(message, 2) for message in parcels
    )
    if length > 1:
        keys, counts, last_hashes = aggregated[:, aggregated[1] > 1]
        aggregated = lookups.totals(
            np.stack([key, counts - 1]) for key in (keys, keys - (last_hashes << 32))
        )
    yield lookups.pack_shard_messages(aggregated[0], shards, aggregated[1])


def _build_shard(
    shard: int, parcels: Iterator[dict], base: float, bits_per_entry: int
) -> Batches:
    keys, counts = lookups.totals(
        lookups.unpack_message(message, 1) for message in parcels
    )
    is_token = keys & 1 == 0
    token_counts = counts[is_token]
    shard_row = {
        "shard": np.int32(shard),
        "bits": bloom.build_filter(
            keys[~is_token], counts[~is_token], base, bits_per_entry
        ),
        "tokens": keys[is_token].tobytes(),
        "counts": token_counts.astype(
            np.min_scalar_type(token_counts.max(initial=0))
        ).tobytes(),
        "n_tokens": int(token_counts.sum()),
        "n_distinct": len(token_counts),
    }
    yield pa.RecordBatch.from_pylist([shard_row])


def _lookup_shard_counts(
    shard: dict | None, keys: np.ndarray, level_counts: np.ndarray
) -> np.ndarray:
    """Look up the counts of sorted keys in one shard."""
    result = np.zeros(len(keys), np.int64)
    is_token = keys & 1 == 0
    if shard:
        result[~is_token] = bloom.lookup_counts(
            shard["bits"], keys[~is_token], level_counts
        )
    if shard and shard["n_distinct"]:
        tokens = np.frombuffer(shard["tokens"], np.uint64)
        counts = np.frombuffer(
            shard["counts"], f"u{len(shard['counts']) // len(tokens)}"
        )
        indices = np.searchsorted(tokens[:-1], keys[is_token])
        result[is_token] = counts[indices] * (tokens[indices] == keys[is_token])
    return result


def _unique_lookup_keys(ngrams: _Ngrams) -> tuple[np.ndarray, np.ndarray]:
    return np.unique_inverse(np.stack([*ngrams.keys, *ngrams.totals]))


def _compute_scores(
    texts: pa.Array, statistics: Statistics, answer: Callable[[np.ndarray], np.ndarray]
) -> dict:
    order, base, n_tokens, n_distinct = statistics
    ngrams = _extract_ngrams(texts, order)
    keys, inverse = _unique_lookup_keys(ngrams)
    counts, totals = np.split(answer(keys)[inverse], [order])
    indices = np.flatnonzero(ngrams.depth)
    baseline = (counts[0, indices] + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))

    probability = baseline
    occurrences = counts[0].copy()
    occurrences[ngrams.depth == 0] = occurrences[-1]
    for length in range(2, order + 1):
        context_count = occurrences[indices - 1] * (ngrams.depth[indices] >= length - 1)
        # An n-gram is no more frequent than its parts, so clipping corrects most Bloom filter errors.
        discounted_total = np.clip(
            totals[length - 2, indices - 1], 0, np.maximum(context_count - 1, 0)
        )
        discounted = np.clip(
            np.minimum(counts[length - 1, indices], occurrences[indices] - 1),
            0,
            discounted_total,
        )
        # Reserve some mass for the lower order even when quantization rounds `discounted_total` up.
        backoff_mass = np.maximum(
            context_count - discounted_total, 1 + context_count * (base - 1) / 4
        )
        probability = (discounted + backoff_mass * probability) / (
            discounted_total + backoff_mass
        )
        occurrences = np.zeros_like(occurrences)
        occurrences[indices] = discounted + 1

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_runs(np.add, values, ngrams.sizes)

    return {
        "n_tokens": ngrams.sizes,
        "n_known": sum_per_text(np.sign(counts[0, indices])),
        "base_score": sum_per_text(np.log10(baseline)),
        "score": sum_per_text(np.log10(probability)),
    }


def _score_by_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    statistics = model.statistics
    n_shards = model.n_shards
    level_counts = bloom.level_counts(statistics.base)
    shards_by_id = {row.shard: row.asDict() for row in model.shards.toLocalIterator()}
    shards = texts.sparkSession.sparkContext.broadcast(shards_by_id)

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        parts = lookups.split_by_shard(keys, n_shards)
        return np.hstack(
            [
                _lookup_shard_counts(shards.value.get(n), keys[part], level_counts)
                for n, part in parts
            ]
        )

    score_batch = partial(_compute_scores, statistics=statistics, answer=lookup_counts)
    scored = arrays.with_computed(
        texts, col("text"), _SCORE_SCHEMA, score_batch, _SLICE_BYTES
    )
    try:
        return materialize(scored.drop("text"), "scores")
    finally:
        shards.destroy()


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    statistics = model.statistics
    n_shards = model.n_shards
    level_counts = bloom.level_counts(statistics.base)

    def build_requests(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, _ = _unique_lookup_keys(_extract_ngrams(batch["text"], statistics.order))
        return lookups.pack_shard_messages(keys, n_shards, block=block_id)

    def handle_requests(shard_id: int, rows: Iterator[dict]) -> Batches:
        shard = None
        for row in rows:
            if row["block"] is None:
                shard = row
            else:
                counts = _lookup_shard_counts(
                    shard, lookups.unpack_message(row, 0)[0], level_counts
                )
                yield lookups.pack_responses(shard_id, [(row["block"], counts)])

    def score_block(batch: pa.RecordBatch, counts: np.ndarray) -> dict:
        return _compute_scores(batch["text"], statistics, lambda _: counts)

    with scratch_tables() as store:
        blocks = store(lookups.pack_into_blocks(texts, block_bytes), "text-blocks")
        inputs = lookups.map_blocks(blocks, build_requests).unionByName(
            model.shards, allowMissingColumns=True
        )
        responses = deliver(
            inputs,
            "shard",
            n_shards,
            handle_requests,
            lookups.MESSAGE_SCHEMA,
            order_by="block",
        )
        stored_responses = store(responses, "counts")
        scored = lookups.join_responses(
            blocks, stored_responses, score_block, texts.schema["id"], _SCORE_SCHEMA
        )
        return materialize(scored, "scores")
