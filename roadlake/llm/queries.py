"""Queries that run each operator on a full table in a data directory, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from roadlake.llm.capture_index import build_capture_index
from roadlake.llm.decontamination import detect_contamination
from roadlake.llm.embedding_dedup import link_embeddings
from roadlake.llm.jaccard import link_similar_texts
from roadlake.llm.language import fit_language_identifier, identify_languages
from roadlake.llm.ngram_model import fit_ngram_model, score_texts
from roadlake.llm.pieces import encode_pieces, load_vocabulary
from roadlake.llm.substring_dedup import remove_spans_from_bytes, find_repeated_passages
from roadlake.llm.toxicity import fit_toxicity, score_toxicity
from roadlake.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from roadlake.llm.warc import read_warc, write_warc
from roadlake.sources.tables import read_table
from roadlake.workspace import temporary_folder

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best segmentations of each document and whether they decode to its text."""
    encoded = encode_pieces(
        corpus_table(spark, data_dir, "documents"), load_vocabulary()
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", "alternatives", "scores", "round_trip"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_identifier(documents.filter(~col("held_out")))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, duplicate group and keep flag at a cosine similarity of 0.95."""
    return link_embeddings(corpus_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a hash of the remaining text per document.

    All repeats of at least 400 bytes are removed. Shorter repeats of more than 50 words are only
    flagged. `n_flagged` counts their bytes together with the removed bytes.
    """
    documents = corpus_table(spark, data_dir, "documents")
    return find_repeated_passages(documents, flag_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes("text"), 256).alias("kept_sha256"),
        "n_flagged",
        (col("n_flagged") > 0).alias("flagged"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and summarize those items."""
    contamination = detect_contamination(
        corpus_table(spark, data_dir, "documents"),
        corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each record with its capture index position."""
    with temporary_folder(spark, "archives") as archive_dir:
        write_warc(corpus_table(spark, data_dir, "pages"), archive_dir)
        captures = build_capture_index(read_warc(spark, archive_dir, payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return captures.select(*record_columns, "url_key", "position", "capture_no")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with unigram and trigram models trained on four fifths of the documents."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 1
    model = fit_ngram_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.statistics.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to models trained on those rules."""
    verdicts = filter_urls(corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = corpus_table(spark, data_dir, "documents")
    return link_similar_texts(documents, shingle_words=4, threshold=0.85)


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids are treated as empty."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds
