"""Five-stage pipeline that turns raw documents into token sequences for training.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name, and all accept empty input.
Stages whose output processes text in Python leave a small Arrow batch size set on the session, so
executor memory usage is as low when the caller writes the result as it is in `run`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from roadlake.functions.columns import as_column
from roadlake.llm.decontamination import detect_contamination
from roadlake.llm.jaccard import drop_similar_texts
from roadlake.llm.language import fit_language_identifier, identify_languages
from roadlake.llm.pieces import encode_pieces, load_vocabulary
from roadlake.llm.queries import corpus_table
from roadlake.llm.substring_dedup import find_repeated_passages, remove_spans_from_text
from roadlake.workspace import materialize, scratch_tables, use_small_arrow_batches

# Low enough to keep a document split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.45

# Roughly 50 short words.
MIN_PASSAGE_BYTES = 250


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language seen in `lang`.

    A document's own `lang` may be null. If it is null everywhere, keep all texts with a letter.
    """
    use_small_arrow_batches(spark)
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_metadata(docs), identifier)
    return _unpack_metadata(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping the lowest ID per group.

    Null IDs sort last, and one copy of identical rows is kept. Texts without words never match.
    """
    return drop_similar_texts(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and drop documents left blank as a result.

    Updates `n_chars` to match. Documents without such passages, including null texts, are unchanged.
    """
    use_small_arrow_batches(spark)
    spans_df = find_repeated_passages(_pack_metadata(docs), min_bytes=MIN_PASSAGE_BYTES)
    is_unchanged = col("n_removed") == 0
    cleaned_df = spans_df.withColumn("text", remove_spans_from_text("text"))
    cleaned_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    return _unpack_metadata(
        cleaned_df.withColumn("others", col("others").withField("n_chars", n_chars)),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; keep null and empty texts."""
    flagged_df = detect_contamination(
        _pack_metadata(docs), corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter(~col("contaminated")), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best tokenizations, verified by decoding; nulls yield no tokens."""
    use_small_arrow_batches(spark)
    encoded_df = encode_pieces(docs, load_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the results between stages."""
    docs = corpus_table(spark, sf_dir, "documents")
    *initial_stages, last_cleaning_stage, encoding_stage = (
        stage for _, stage in STAGES
    )
    with scratch_tables() as write_scratch:
        for stage in initial_stages:
            docs = write_scratch(stage(spark, docs, sf_dir), "corpus")
        docs = materialize(last_cleaning_stage(spark, docs, sf_dir), "clean-corpus")
    return encoding_stage(spark, docs, sf_dir)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct to avoid name collisions with operator output."""
    metadata = struct(*(as_column(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _unpack_metadata(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    metadata = col("others")
    return packed_df.select(
        *(n if n == "text" else metadata[n].alias(n) for n in original_df.columns)
    )
