"""Language identification with a bidirectional recurrent network over UTF-8 bytes.

Texts are split into consecutive windows that are processed in batches, so a very long text costs
no more per byte than a short one. The network predicts language probabilities for every byte,
which are mean-pooled over the text to give the document's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod

from roadlake.functions.columns import as_column
from roadlake.llm import arrays, gru
from roadlake.llm.fitting import collect_sample, stratified_sample

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 512
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.03
_SPANS_SCHEMA = "lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with its language labels and window size in bytes."""

    network: gru.Network
    languages: tuple[str, ...]
    window: int


def fit_language_identifier(
    labelled: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 4096,
    sample_bytes_per_row: int = 2048,
    hidden: int = 8,
    window: int = 128,
    steps: int = 400,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a sample of at most `sample_rows` rows, stratified equally by language.

    Each sampled row contributes up to `sample_bytes_per_row` bytes from a random offset in its
    text. The id is used only for sampling. Rows with a null label or no text are ignored; if no
    rows remain, the identifier has no languages.
    """
    key = as_column(id_column)
    text = as_column(text_column).cast("binary")
    max_offset = greatest(F.length(text) - sample_bytes_per_row, lit(0))
    start = pmod(F.hash(key), max_offset + 1) + 1
    excerpt = text.substr(start, lit(sample_bytes_per_row))
    label = as_column(label_column).cast("string")
    examples = labelled.select(
        key.alias("key"), excerpt.alias("text"), label.alias("label")
    )
    sample = collect_sample(stratified_sample(examples, sample_rows))
    sample = sample.filter(arrays.byte_lengths(sample["text"]) > 0)

    languages, classes = np.unique(sample["label"].to_numpy(False), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_network(max(1, len(languages)), hidden, rng)
    if len(languages) > 1:
        batches = _training_batches(sample["text"], classes, window, rng)
        gru.train(network, batches, steps, _LEARNING_RATE)
    return LanguageIdentifier(network, tuple(languages), window)


def identify_languages(
    df: DataFrame,
    identifier: LanguageIdentifier,
    text_column: str = "text",
    spans: bool = False,
) -> DataFrame:
    """Add each text's predicted language `lang_pred` and its pooled probability `score`.

    With `spans`, also add `lang_spans`, the byte ranges that have the same predicted language.
    Texts that are null or have no letters get `und`, score 0 and no spans, as do all texts if the
    identifier has no languages. Ties are broken alphabetically. Each row is classified
    independently, without truncation. Existing columns with the same names are replaced.
    """
    labels = pa.array([*identifier.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> dict:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        is_classifiable = has_letters & bool(identifier.languages)
        texts = pc.if_else(is_classifiable, texts, "")
        sizes = arrays.byte_lengths(texts)
        prob_sums, byte_classes = _predict_texts(identifier, texts, spans)
        predictions = np.where(
            is_classifiable, prob_sums.argmax(axis=1), len(labels) - 1
        )
        score = np.minimum(prob_sums.max(axis=1) / np.maximum(sizes, 1), 1)
        columns = {"lang_pred": labels.take(predictions), "score": score}
        return columns | (
            {"lang_spans": _build_language_spans(byte_classes, sizes, labels)}
            if spans
            else {}
        )

    schema = "lang_pred string, score double" + (f", {_SPANS_SCHEMA}" if spans else "")
    return arrays.with_computed(df, as_column(text_column), schema, predict_batch)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )


def _training_batches(
    texts: pa.Array, classes: np.ndarray, window: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows; short ones give the most signal per byte."""
    data, offsets = arrays.flatten_bytes(texts)
    sizes = np.diff(offsets)
    weights = sizes / np.bincount(classes, sizes)[classes]
    while True:
        length = max(1, window // rng.choice([1, 2, 4, 4, 4, 8, 8, 8]))
        rows = rng.choice(len(texts), _TRAINING_BATCH_SIZE, p=weights / weights.sum())
        starts = offsets[rows] + rng.integers(np.maximum(sizes[rows] - length, 0) + 1)
        yield _extract_windows(data, starts, offsets[rows + 1], length), classes[rows]


def _predict_texts(
    identifier: LanguageIdentifier, texts: pa.Array, label_bytes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's summed byte probabilities and, with `label_bytes`, each byte's class."""
    data, offsets = arrays.flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // identifier.window)
    text_ids = arrays.sizes_to_run_ids(window_counts)
    starts = (
        offsets[text_ids] + arrays.concat_ranges(0, window_counts) * identifier.window
    )
    ends = offsets[text_ids + 1]

    prob_sums = np.zeros((len(starts), identifier.network.output.shape[1]))
    byte_classes = [np.zeros(0, np.intp)]
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        symbols = _extract_windows(data, starts[batch], ends[batch], identifier.window)
        probs = gru.predict_proba(identifier.network, symbols)
        prob_sums[batch] = probs.sum(axis=0).T
        if label_bytes:
            byte_classes.append(probs.argmax(axis=1).T[symbols.T != gru.PADDING])
    return arrays.reduce_runs(np.add, prob_sums, window_counts), np.concatenate(
        byte_classes
    )


def _build_language_spans(
    byte_classes: np.ndarray, sizes: np.ndarray, labels: pa.Array
) -> pa.Array:
    text_ids = arrays.sizes_to_run_ids(sizes)
    starts = arrays.run_starts(text_ids * len(labels) + byte_classes)
    lengths = np.diff(starts, append=len(text_ids))
    relative_starts = starts - arrays.sizes_to_offsets(sizes)[text_ids[starts]]
    fields = [
        relative_starts,
        relative_starts + lengths,
        labels.take(byte_classes[starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return arrays.to_list_array(
        spans, np.bincount(text_ids[starts], minlength=len(sizes))
    )
