"""Test the named corpus queries on the sample tables using reference SQL or held-out accuracy."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

from roadlake.crosscheck import get_query_sql
from roadlake.llm import queries
from tests.compare import assert_same_table


def join_query_with_table(spark, query, data_dir: str, table_name: str) -> pd.DataFrame:
    return (
        query(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/{table_name}.parquet"))
    )


def is_in_fold(pdf: pd.DataFrame, n_folds: int, fold: int) -> pd.Series:
    return pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.benchmark_contamination,
        queries.similar_documents,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    assert_same_table(query(spark, data_dir), expected)


def test_language_detection_held_out_accuracy(spark, data_dir):
    result = join_query_with_table(
        spark, queries.document_languages, data_dir, "documents"
    )
    assert result.held_out.equals(is_in_fold(result, 3, 1))
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_toxicity_held_out_recall_and_false_positive_rate(spark, data_dir):
    result = join_query_with_table(spark, queries.document_toxicity, data_dir, "labels")
    assert result.held_out.equals(is_in_fold(result, 5, 0))
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.05


def test_language_model_beats_baseline_on_held_out_texts(spark, data_dir):
    result = queries.language_model_scores(spark, data_dir).toPandas()
    assert result.held_out.equals(is_in_fold(result, 5, 1))
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (result.score > result.base_score)[result.held_out].mean() > 0.75


def test_every_page_is_archived_and_classified(spark, data_dir):
    archived = join_query_with_table(spark, queries.archived_pages, data_dir, "pages")
    digests = archived.html.map(lambda html: hashlib.sha1(html.encode()).hexdigest())
    verdicts = queries.url_verdicts(spark, data_dir).toPandas()
    assert len(verdicts) == len(archived) and archived.payload_digest.equals(digests)
    assert (
        (verdicts.block_probability > 0.5) == (verdicts.verdict == "block")
    ).mean() > 0.95


def test_every_document_is_tokenized_and_checked_for_repeated_passages(spark, data_dir):
    result = join_query_with_table(
        spark, queries.repeated_passages, data_dir, "documents"
    )
    digests = result.text.map(lambda text: hashlib.sha256(text.encode()).hexdigest())
    assert (result.kept_sha256 == digests).equals(result.n_spans == 0)
    duplicates = result[result.text.duplicated(keep=False) & (result.n_bytes >= 400)]
    assert len(duplicates) and duplicates.n_removed.equals(duplicates.n_bytes)
    assert queries.piece_segmentations(spark, data_dir).where(
        "round_trip"
    ).count() == len(result)


def test_repeat_of_over_fifty_short_words_is_flagged_but_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in (("a", 51), ("b", 50))
    )
    texts = [f"one {over_limit} two", f"three\n{over_limit}\nfour", at_limit, at_limit]
    pd.DataFrame({"doc_id": range(4), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    assert result_df.columns[:5] == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert result_df.collect() == [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            n_flagged,
            n_flagged > 0,
        )
        for doc_id, (text, n_flagged) in enumerate(
            zip(texts, [len(over_limit), len(over_limit), 0, 0])
        )
    ]
