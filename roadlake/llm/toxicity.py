"""Document toxicity classification with a word-level string-kernel support vector machine (SVM).

Labels are per document, and most sentences in a toxic document are harmless. The SVM is therefore
trained on the sentences of clean documents as negatives, and on the sentences of toxic documents
that contain their highest-scoring words as positives. Logistic regression then maps a document's
word margins and length to the probability that it is toxic.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from roadlake.functions.columns import as_column
from roadlake.llm import arrays
from roadlake.llm.fitting import (
    collect_sample,
    fit_logistic,
    predict_logistic,
    stratified_sample,
)
from roadlake.llm.insult_svm import (
    InsultSvm,
    fit_insult_svm,
    tokenize_normalised,
    score_word_toxicity,
)
from roadlake.llm.words import Words

_SENTENCE_END = r"[.!?]\s|\n"
_NUM_MINHASHES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic coefficients that pool its margins per document."""

    svm: InsultSvm
    pooling: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 6000,
    sample_bytes: int = 2**23,
    landmarks: int = 512,
    decay: float = 0.7,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train on a class-balanced sample of at most `sample_rows` rows and `sample_bytes` of text.

    A document may be a single sentence, and is toxic if its label is 1. The id is used only as the
    join key and for sampling. The longest texts are dropped if the sample exceeds the byte limit.
    Null ids and labels are ignored. If there are no toxic training documents, every score is 0.
    """
    join_key = as_column(id_column).alias("key")
    label = as_column(label_column).cast("int") == 1
    texts_df = documents.select(join_key, _to_valid_utf8(text_column).alias("text"))
    labels_df = labels.select(join_key, label.alias("label"))
    sample = _collect_labelled_sample(texts_df, labels_df, sample_rows, sample_bytes)
    words = tokenize_normalised(sample["text"])
    is_toxic = sample["label"].to_numpy(False)
    keep_mask = _deduplicate_by_minhash(words, is_toxic)
    labelled_sentences = label_sentences(
        sample["text"].filter(keep_mask), is_toxic[keep_mask]
    )
    svm = fit_insult_svm(*labelled_sentences, landmarks, decay, cost)

    features = _pool_margins(words, svm.margins(words.spellings)[words.index])
    coefficients = fit_logistic(features, is_toxic, sample["weight"].to_numpy())
    return ToxicityModel(
        svm, coefficients if is_toxic.any() else np.append(coefficients[:-1], -np.inf)
    )


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's toxicity probability as `score`, and `predicted` (1 if `score` >= 0.5).

    `insults` lists the words with a positive margin. Null text is treated as empty. Rows are scored
    independently, and existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        words = tokenize_normalised(texts)
        margins = model.svm.margins(words.spellings)[words.index]
        score = predict_logistic(_pool_margins(words, margins), model.pooling)
        insult_counts = np.bincount(
            arrays.sizes_to_run_ids(words.counts)[margins > 0], minlength=len(texts)
        )
        insults = arrays.to_list_array(
            words.spellings.take(words.index[margins > 0]), insult_counts
        )
        return {"score": score, "predicted": score >= 0.5, "insults": insults}

    schema = "score double, predicted int, insults array<string>"
    return arrays.with_computed(
        df, _to_valid_utf8(text_column), schema, score_batch, slice_bytes=2**24
    )


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the sentences whose label can be inferred from the document label, with those labels.

    A toxic document contributes the sentences containing a word that scores above the chance
    threshold or, if there are none, the sentences containing its highest-scoring word.
    """
    sentence_lists = pc.split_pattern_regex(texts.fill_null(""), _SENTENCE_END)
    sentences = sentence_lists.flatten()
    sentence_counts = sentence_lists.value_lengths().to_numpy()
    words = tokenize_normalised(sentences)
    document_words = words._replace(
        counts=arrays.reduce_runs(np.add, words.counts, sentence_counts)
    )
    max_scores = arrays.reduce_runs(
        np.maximum,
        score_word_toxicity(document_words, is_toxic)[words.index],
        words.counts,
    )

    chance_threshold = math.log(len(words.spellings) + 1)
    thresholds = np.minimum(
        arrays.reduce_runs(np.maximum, max_scores, sentence_counts), chance_threshold
    )
    labels = np.repeat(is_toxic, sentence_counts)
    has_label = ~labels | (
        (max_scores >= np.repeat(thresholds, sentence_counts)) & (max_scores > 0)
    )
    return sentences.filter(has_label), labels[has_label]


def _to_valid_utf8(text_column: str) -> Column:
    return make_valid_utf8(as_column(text_column).cast("string"))


def _collect_labelled_sample(
    texts_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    # Duplicate ids can fan out the join, so the row limit is applied again below.
    joined_df = texts_df.join(broadcast(stratified_sample(labels_df, max_rows)), "key")
    sized_df = joined_df.withColumn("bytes", coalesce(octet_length("text"), lit(0)))
    shortest_first = Window.orderBy("bytes", "draw").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_df = (
        sized_df.filter(col("bytes") <= max_bytes).orderBy("draw").limit(max_rows)
    )
    cumulative_df = sample_df.withColumn("total", F.sum("bytes").over(shortest_first))
    return collect_sample(cumulative_df.filter(col("total") <= max_bytes))


def _deduplicate_by_minhash(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask keeping one text per near-duplicate group, as copies inflate word toxicity."""
    token_hashes = arrays.mix64(words.index.astype(np.int64))
    shingle_hashes = (
        arrays.mix64(arrays.mix64(np.roll(token_hashes, 2)) + np.roll(token_hashes, 1))
        + token_hashes
    )
    collision_counts = np.zeros(len(is_toxic), np.int64)
    for _ in range(_NUM_MINHASHES):
        shingle_hashes = arrays.mix64(shingle_hashes)
        signature = (
            arrays.reduce_runs(np.minimum, shingle_hashes, words.counts) + is_toxic
        )
        _, first_indices, group_ids, _ = np.unique_all(signature)
        collision_counts += first_indices[group_ids] != np.arange(len(is_toxic))
    return collision_counts == 0


def _pool_margins(words: Words, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: max and log sum of the shifted, clipped margins, and log length."""
    clipped_margins = np.clip(margins + 0.5, 0, 1)
    max_margins = arrays.reduce_runs(np.maximum, clipped_margins, words.counts)
    margin_sums = arrays.reduce_runs(np.add, clipped_margins, words.counts)
    return np.column_stack(
        [max_margins, np.log1p(margin_sums), np.log1p(words.counts / 100)]
    )
