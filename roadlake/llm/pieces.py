"""SentencePiece N-best encoding and decoding.

The vocabulary is loaded from a SentencePiece model file and is never trained here. Texts are not
normalized, so every segmentation decodes to exactly the original text.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from roadlake.functions.columns import ColumnOrName, as_column
from roadlake.llm import arrays, lattice

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0
# Total text bytes across all paths processed at once. A task needs about 25 times as much memory.
_PATH_BYTES = 2**20
_ENCODED_SCHEMA = "ids array<int>, alternatives array<array<int>>, scores array<double>, round_trip boolean"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece, and the fallback piece id for each byte value.

    If `leading_space` is set, texts are encoded as if they began with a space.
    """

    pieces: list[bytes]
    scores: np.ndarray
    fallback: np.ndarray
    leading_space: bool


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file with byte fallback, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    A unigram model scores its pieces by log probabilities. A byte-pair model only ranks them, and
    the ranks become probabilities by Zipf's law. Its best path is then a likely segmentation in
    that vocabulary, which need not be the one that its merges produce.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(model.vocab_size()))
    fallback = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(fallback)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")

    pieces = [
        piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
    ]
    is_special = np.any(
        [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
    )
    for piece in np.flatnonzero(is_special):
        pieces[piece] = b""
    for byte, piece in enumerate(fallback):
        pieces[piece] = bytes([byte])

    scores = np.array(model.get_score(ids))
    is_normal = ~is_special & ~np.isin(ids, fallback)
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, is_normal.sum() + 1)
        scores[is_normal] = np.log(weights / weights.sum())
    scores[~is_normal] = scores[is_normal].min() - _FALLBACK_PENALTY
    # Round to multiples of 2**-20 so sums are exact in any order and equally likely paths tie.
    scores = np.round(scores * 2**20) / 2**20
    leading_space = model.normalize("a").startswith(_SPACE_MARK)
    return Vocabulary(pieces, scores, np.array(fallback), leading_space)


def encode_pieces(
    df: DataFrame, vocabulary: Vocabulary, n_best: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add the `n_best` most likely segmentations of each full text.

    `ids` holds the best segmentation and `alternatives` holds any others in rank order. `scores`
    holds the natural log probabilities of all of them, and `round_trip` is true if they all decode
    to the original text. Tie-breaking depends only on the text. A null or empty text has a single
    empty segmentation. Existing columns with these names are replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    # The trie is many times the size of the vocabulary, so each task builds its own.
    trie_cache: list[lattice.PieceTrie] = []

    def encode_batch(texts: pa.Array) -> dict:
        if not trie_cache:
            trie_cache.append(_build_vocabulary_trie(vocabulary))
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" " * vocabulary.leading_space)
        prefixed = pc.if_else(arrays.byte_lengths(texts) > 0, prefixed, texts)
        ids, sizes, scores, counts = lattice.best_segmentations(
            trie_cache[0], prefixed, n_best
        )

        paths = arrays.to_list_array(ids, sizes)
        counts = np.array(counts)
        is_best = arrays.concat_ranges(0, counts) == 0
        matches_text = pc.equal(
            _decode_paths(vocabulary, paths),
            texts.take(arrays.sizes_to_run_ids(counts)),
        )
        return {
            "ids": paths.filter(is_best),
            "alternatives": arrays.to_list_array(paths.filter(~is_best), counts - 1),
            "scores": arrays.to_list_array(scores, counts),
            "round_trip": arrays.reduce_runs(
                np.logical_and, matches_text.to_numpy(False), counts
            ),
        }

    slice_bytes = max(1, _PATH_BYTES // max(4, n_best))
    return arrays.with_computed(
        df, as_column(text_column), _ENCODED_SCHEMA, encode_batch, slice_bytes
    )


def decode_pieces(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become
    replacement characters.
    """

    def decode_batch(paths: pa.Array) -> pa.Array:
        return pc.if_else(paths.is_valid(), _decode_paths(vocabulary, paths), None)

    valid_ids = F.filter(
        as_column(ids), lambda piece_id: piece_id.between(0, len(vocabulary.pieces) - 1)
    )
    return make_valid_utf8(arrow_udf(decode_batch, "binary")(valid_ids).cast("string"))


def _build_vocabulary_trie(vocabulary: Vocabulary) -> lattice.PieceTrie:
    is_byte = np.isin(np.arange(len(vocabulary.pieces)), vocabulary.fallback)
    matchable_pieces = pa.array(vocabulary.pieces, pa.binary(), mask=is_byte)
    return lattice.build_trie(matchable_pieces, vocabulary.fallback, vocabulary.scores)


def _decode_paths(vocabulary: Vocabulary, paths: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(
        pa.array(vocabulary.pieces).take(paths.flatten())
    )
    sizes = paths.value_lengths().fill_null(0).to_numpy()
    texts = arrays.unflatten_bytes(data, offsets[arrays.sizes_to_offsets(sizes)]).cast(
        pa.binary()
    )
    if not vocabulary.leading_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
