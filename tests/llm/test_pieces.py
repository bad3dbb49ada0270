"""Test n-best segmentation against exhaustive search, SentencePiece and round-trip decoding."""

import os
import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece

from roadlake.llm import arrays, pieces
from roadlake.llm.arrays import to_list_array
from roadlake.llm.lattice import best_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> pieces.Vocabulary:
    return pieces.load_vocabulary()


def compute_n_best_scores(
    vocabulary: pieces.Vocabulary, text: str, n_best: int
) -> list[float]:
    """Compute the n best segmentation scores by dynamic programming over prefixes."""
    ids = set(range(len(vocabulary.pieces))) - set(vocabulary.fallback)
    piece_scores = {
        vocabulary.pieces[piece_id]: vocabulary.scores[piece_id] for piece_id in ids
    }
    best_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            piece = text[start:end].encode()
            if piece in piece_scores or end - start == 1:
                fallback_score = vocabulary.scores[
                    vocabulary.fallback[list(piece)]
                ].sum()
                candidates += [
                    score + piece_scores.get(piece, fallback_score)
                    for score in best_scores[start]
                ]
        best_scores.append(sorted(candidates, reverse=True)[:n_best])
    return best_scores[-1]


def write_unigram_model(
    path, scores: dict[str, float], byte_fallback: bool = True
) -> str:
    """Write a SentencePiece protobuf model for a synthetic vocabulary and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    entries = [
        encode_entry("<unk>", 0, 2),
        *(encode_entry(piece, score, 1) for piece, score in scores.items()),
    ]
    entries += [
        encode_entry(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    specs = encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    ) + encode_field(3, b"\x20\x00")
    path.write_bytes(b"".join(entries) + specs)
    return str(path)


@pytest.mark.parametrize("n_best", [1, 2, 4, 25])
def test_best_segmentations_returns_top_paths_in_score_order(vocabulary, n_best):
    rng = random.Random(n_best)
    texts = [
        " " + generate_text(rng, n_words, language)
        for n_words in (1, 12)
        for language in SYLLABLES
    ]
    texts += [" " * 40, "a" * 70, " to to to to to to", "x", "", "𓀀▁é\r\n\t梦🚧 <s>"]
    result = best_segmentations(
        pieces._build_vocabulary_trie(vocabulary), pa.array(texts), n_best
    )
    paths_by_text = to_list_array(
        to_list_array(result.ids, result.sizes), result.counts
    ).to_pylist()
    for text, paths, scores in zip(
        texts, paths_by_text, to_list_array(result.scores, result.counts).to_pylist()
    ):
        assert scores == compute_n_best_scores(vocabulary, text, n_best)
        assert scores == [vocabulary.scores[path].sum() for path in paths]
        assert len(set(map(tuple, paths))) == len(paths)
        assert {b"".join(vocabulary.pieces[i] for i in path) for path in paths} == {
            text.encode()
        }


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    tokens = "▁ a b c ▁a ▁b ab bc ca abc ▁ab bca cab".split()
    path = write_unigram_model(
        tmp_path / "m.model", {token: -1 - 5 * rng.random() for token in tokens}
    )
    texts = ["abcab", "cabc b", "a  bca"]
    docs_df = documents(spark, enumerate(texts))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.encode_pieces(docs_df, pieces.load_vocabulary(path), 3).collect():
        assert [row.ids, *row.alternatives] == processor.nbest_encode_as_ids(
            row.text, 3
        )


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        pieces.load_vocabulary(
            write_unigram_model(tmp_path / "m.model", {"a": -1.5}, False)
        )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    long_text = generate_text(random.Random(2), 30_000, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "trail ",
        "a▁b",
        "z" * 3_000,
        long_text,
        "same",
        "same",
    ]
    docs_df = add_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "ids", "scores"
    )
    encoded_df = pieces.encode_pieces(docs_df, vocabulary)
    rows = encoded_df.withColumn(
        "back", pieces.decode_pieces("ids", vocabulary)
    ).collect()
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [row.text for row in rows] == texts and rows[-1] == rows[-2]
    assert (rows[0].ids, rows[0].alternatives, rows[0].scores) == ([], [], [0.0])
    for row in rows:
        assert (
            row.round_trip
            and row.back == (row.text or "")
            and row["_computed"] == "clutter"
        )
        assert {processor.decode(path) for path in [row.ids, *row.alternatives]} == {
            row.back
        }


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    utf8_lead_byte_id = int(vocabulary.fallback[0xC3])
    rows = [(None,), ([],), ([1, None, -5, 10**6, 272, 2],), ([utf8_lead_byte_id],)]
    decoded_df = table(spark, rows, "ids array<int>").select(
        pieces.decode_pieces("ids", vocabulary)
    )
    assert [row[0] for row in decoded_df.collect()] == [None, "", "the", "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pieces.encode_pieces(documents(spark, []), vocabulary).collect() == []


def test_encoding_large_batch_uses_bounded_memory(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(
        arrays, "with_computed", lambda _df, _text, _schema, *args: args
    )
    encode_batch, slice_bytes = pieces.encode_pieces(documents(spark, []), vocabulary)
    rng = random.Random(0)
    texts = pa.array([generate_text(rng, 500) for _ in range(30)] * 30)
    encode_batch(texts[:1])

    tracemalloc.start()
    try:
        for batch_slice in arrays.text_slices(texts, slice_bytes):
            assert encode_batch(texts[batch_slice])["round_trip"].all()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert texts.nbytes > 2**21 and peak_bytes < 48 * 2**20
