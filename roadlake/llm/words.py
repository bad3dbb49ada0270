"""Tokenize batches of text by lowercasing ASCII letters and splitting on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadlake.llm.arrays import byte_lengths, text_slices

_SLICE_BYTES = 2**20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `spellings` is the vocabulary, `index` holds each word's position in the vocabulary, and
    `counts` holds the word count of each text.
    """

    spellings: pa.Array
    index: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. Null texts have a word count of zero."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    is_non_empty = byte_lengths(trimmed) > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(is_non_empty))
    counts = np.zeros(len(texts), np.int64)
    counts[is_non_empty] = word_lists.value_lengths()
    encoded = word_lists.flatten().dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    # Tokenize in slices, because splitting uses many times the memory of the input and output.
    for row_slice in text_slices(texts, _SLICE_BYTES):
        words = split_words(texts[row_slice])
        vocab = words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes.append(vocab_hashes[words.index])
        counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(counts)
