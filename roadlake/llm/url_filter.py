"""Rule-based URL filtering, with byte n-gram models as a fallback for unmatched URLs.

One byte-level Markov model is trained on accepted URLs and another on rejected URLs. Both have
variable order: a context is kept only if it occurs at a minimum fraction of all positions, and
Witten-Bell smoothing reserves some probability mass for the next shorter context. A URL's score is
its log-likelihood ratio per byte, calibrated by logistic regression on held-out URLs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roadlake.functions.columns import as_column
from roadlake.llm import arrays
from roadlake.llm.fitting import fit_logistic, predict_logistic
from roadlake.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"

# Start and end markers for a URL; neither byte occurs in valid UTF-8.
_BEFORE, _AFTER = 0xFE, 0xFF
_MAX_ORDER = 6
_CALIBRATION_FOLDS = 5
_SCORE_DECIMALS = 3


class Rule(NamedTuple):
    """The `verdict` for a `host` and its subdomains, where the URL's path starts with `path`."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """The accepted and rejected URL models and the logistic `calibration` of their log ratio.

    `grams` holds the sorted n-gram codes (a context and the next byte), and `shares` their
    discounted probabilities. `escapes` holds the backoff weight of each of the sorted `contexts`.
    `shares` and `escapes` each have one column for accepted URLs and one for rejected URLs.
    """

    order: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    calibration: np.ndarray


def filter_urls(
    df: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    block_above: float = 0.5,
) -> DataFrame:
    """Classify each URL by its matching rule, falling back to models trained on the matched URLs.

    Adds the columns of `apply_rules` and `score_urls`, with a `verdict` for every row. A null URL
    is treated as empty, and URLs are not deduplicated before training.
    """
    temp_url_column = arrays.unique_column_name(df, "url")
    labelled_df = apply_rules(
        df.withColumn(temp_url_column, as_column(url_column)), rules, temp_url_column
    )
    model = fit_url_model(labelled_df, col("verdict") == BLOCK, temp_url_column)
    predicted_verdict = when(col("block_probability") > block_above, BLOCK).otherwise(
        ALLOW
    )
    scored_df = score_urls(labelled_df, model, temp_url_column).drop(temp_url_column)
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` with its `verdict` (null if no match).

    Ties are broken by rule order. Existing columns with these names are replaced.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))
    rules_array = rules_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )

    def matches_url(rule: Column) -> Column:
        host, domain = (concat(lit("."), name) for name in (col("host"), rule["host"]))
        return host.endswith(domain) & col("path").startswith(rule["path"])

    url = as_column(url_column)
    rule = get(F.filter(rules_array, matches_url), 0)
    return df.withColumns({"host": url_host(url), "path": url_path(url)}).withColumns(
        {"rule": concat(rule["host"], rule["path"]), "verdict": rule["verdict"]}
    )


def fit_url_model(
    df: DataFrame,
    is_rejected: Column,
    url_column: str = "url",
    order: int = 5,
    min_context_share: float = 5e-4,
) -> UrlModel:
    """Fit the URL model on all rows where `is_rejected` is not null.

    Calibration uses a 20% holdout set, scored by models trained on the remaining URLs.

    Each context length has at most 1 / `min_context_share` contexts with 256 successors each, which
    bounds the model size for any number of URLs. Without calibration rows, every probability is 0.5.
    """
    if not 0 <= order <= _MAX_ORDER or min_context_share <= 0:
        raise ValueError(
            f"order must be at most {_MAX_ORDER} and min_context_share positive"
        )
    url = as_column(url_column).cast("string")
    labelled_df = df.select(url.alias("text"), is_rejected.alias("rejected")).dropna(
        subset="rejected"
    )
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    full_model, train_model = (
        _build_smoothed_model(
            _collect_ngram_counts(train_df, order, min_context_share), order
        )
        for train_df in (labelled_df, labelled_df.filter(~is_holdout))
    )

    rounded_score = F.round("score", _SCORE_DECIMALS).alias("score")
    scored_df = score_urls(labelled_df.filter(is_holdout), train_model, "text")
    score_counts = scored_df.groupBy(rounded_score, "rejected").count().toArrow()
    score, label, count = (column.to_numpy() for column in score_counts.columns)
    return replace(full_model, calibration=fit_logistic(score[:, None], label, count))


def score_urls(df: DataFrame, model: UrlModel, url_column: str = "url") -> DataFrame:
    """Add `score`, the rejected/accepted log-likelihood ratio per byte, and `block_probability`."""

    def score_batch(urls: pa.Array) -> dict:
        ngrams, sizes = _encode_ngrams(urls, model.order)
        probability = np.full((sizes.sum(), 2), 1 / 256)
        for codes in ngrams:
            probability *= _lookup_values(model.contexts, model.escapes, codes >> 8, 1)
            probability += _lookup_values(model.grams, model.shares, codes, 0)
        log_ratios = np.log(probability[:, 1] / probability[:, 0])
        score = arrays.reduce_runs(np.add, log_ratios, sizes) / sizes
        return {
            "score": score,
            "block_probability": predict_logistic(score[:, None], model.calibration),
        }

    schema = "score double, block_probability double"
    return arrays.with_computed(
        df, as_column(url_column), schema, score_batch, slice_bytes=2**20
    )


def _encode_ngrams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode the n-grams of each context length as a leading 1 bit, the context and the next byte."""
    data, offsets = arrays.flatten_bytes(urls)
    sizes = np.diff(offsets) + 1
    positions = arrays.concat_ranges(
        arrays.sizes_to_offsets(sizes + order)[:-1] + order, sizes
    )
    padded = np.full(sizes.sum() + order * len(urls), _BEFORE)
    padded[positions] = np.insert(data, offsets[1:], _AFTER)
    code, ngrams = 0, []
    for lag in range(order + 1):
        code = code | padded[positions - lag] << 8 * lag
        ngrams.append(code | 1 << 8 * (lag + 1))
    return ngrams, sizes


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, 2**19):
        ngrams, sizes = _encode_ngrams(batch["text"], order)
        labels = np.repeat(batch["rejected"].to_numpy(False), sizes)
        codes, counts = np.unique_counts(np.stack(ngrams) << 1 | labels)
        rejected_counts = counts * (codes & 1)
        yield pa.record_batch(
            {"gram": codes >> 1, "all": counts, "rejected": rejected_counts}
        )


def _collect_ngram_counts(
    labelled_df: DataFrame, order: int, min_context_share: float
) -> pa.Table:
    total_positions = labelled_df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    ).first()[0]
    context_count = F.sum("all").over(Window.partitionBy(shiftright("gram", 8)))
    return (
        labelled_df.mapInArrow(
            partial(_count_batch_ngrams, order=order),
            "gram long, all long, rejected long",
        )
        .groupBy("gram")
        .agg(F.sum("all").alias("all"), F.sum("rejected").alias("rejected"))
        .withColumn("in_context", context_count)
        .filter(col("in_context") >= min_context_share * (total_positions or 0))
        .select("gram", (col("all") - col("rejected")).alias("accepted"), "rejected")
        .toArrow()
        .sort_by("gram")
    )


def _build_smoothed_model(ngram_counts: pa.Table, order: int) -> UrlModel:
    ngrams = ngram_counts["gram"].to_numpy()
    counts = np.column_stack([ngram_counts["accepted"], ngram_counts["rejected"]])
    contexts, sizes = np.unique_counts(ngrams >> 8)
    totals, distinct_counts = (
        arrays.reduce_runs(np.add, values, sizes)
        for values in (counts, np.sign(counts))
    )
    distinct_counts = np.maximum(distinct_counts, 1)
    probabilities = counts / np.repeat(totals + distinct_counts, sizes, axis=0)
    return UrlModel(
        order,
        ngrams,
        probabilities,
        contexts,
        distinct_counts / (totals + distinct_counts),
        np.zeros(2),
    )


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    if not len(keys):
        return np.full((len(query_keys), 2), default)
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where((keys[indices] == query_keys)[:, None], values[indices], default)
