"""Test the corpus pipeline on synthetic documents, with one injected case per stage."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from roadlake.llm.pieces import decode_pieces, load_vocabulary
from tests.llm.corpus import (
    SYLLABLES,
    replace_random_words,
    generate_text,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(
    spark, output_dir, rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    doc_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    conflicting_columns = [
        "score",
        "others",
        "n_removed",
        "contaminated",
        "component_id",
    ]
    docs_df = add_conflicting_columns(
        table(spark, doc_rows, DOCUMENTS_SCHEMA), *conflicting_columns
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    clean_rows += [(None, generate_text(rng, 20_000), None)]
    passage, benchmark_text, prefix, suffix = (
        generate_text(rng, size) for size in (55, 15, 60, 60)
    )
    dirty_rows = [
        (30, None, "aa"),
        (31, "", "aa"),
        (32, "12 + 7 = 19", None),
        (33, replace_random_words(rng, clean_rows[0][1], 1), "aa"),
        clean_rows[1],
        (34, f"{prefix}<{passage}", "aa"),
        (35, f"{passage}>{suffix}", "aa"),
        (36, passage, "aa"),
        (37, f"{generate_text(rng, 50)} {benchmark_text.upper()}", "aa"),
    ]
    input_dir = write_data_dir(
        spark, tmp_path, dirty_rows + clean_rows, [(1, benchmark_text), (None, None)]
    )

    tokens_df = corpus_pipeline.run(spark, input_dir)
    actual = tokens_df.withColumn(
        "text", decode_pieces("ids", load_vocabulary())
    ).collect()
    expected = [*clean_rows, (34, f"{prefix}<", "aa"), (35, f">{suffix}", "aa")]
    assert len(actual) == len(expected)
    assert {(row.doc_id, row.text, row.lang) for row in actual} == set(expected)
    assert all(row.round_trip and row.n_chars == len(row.text) for row in actual)
    assert {(row.score, row.others, row.contaminated) for row in actual} == {
        ("clutter",) * 3
    }


def test_stages_accept_empty_input_and_preserve_schema(spark, tmp_path):
    input_dir = write_data_dir(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = [stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 4), ("12m", 12)])
def test_encode_tokens_limits_arrow_batch_size(spark, set_conf, chosen, megabytes):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_conf(conf_key, chosen or "64m")
    if not chosen:
        spark.conf.unset(conf_key)
    docs_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a ', 5000) AS text"
    )
    corpus_pipeline.encode_tokens(spark, docs_df, "")

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    max_batch_bytes = max(
        row["size"]
        for row in docs_df.mapInArrow(get_batch_sizes, "size long").collect()
    )
    assert round(max_batch_bytes / 2**20) == megabytes
