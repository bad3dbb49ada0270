"""A support vector machine with a subsequence kernel, trained on labelled sentences.

A single insult makes a sentence toxic regardless of its length, so a sentence's margin is the
maximum over its words. Training uses multiple-instance learning: every word of a clean sentence
must lie below the margin, and one witness (the top-scoring instance) of each toxic sentence above
it. Each iteration reselects the witnesses and adds hard negatives to the Nyström landmarks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlake.llm import arrays, string_kernel
from roadlake.llm.words import Words, split_words

# Symbols 0 and 1 are word boundary markers. Long words are split into overlapping pieces.
_LETTERS = string_kernel.SYMBOLS - 2
_PIECE, _STRIDE = 18, 9
_MIN_SPELLED_OUT_LETTERS = 4
_SOLVES = 4
_CLEAN_WORDS_PER_LANDMARK = 3


@dataclass(frozen=True)
class InsultSvm:
    """A trained SVM: `bias` plus the kernel values against `landmarks`, weighted by `coefficients`.

    Each code point in `alphabet` maps to a distinct symbol; rarer characters reuse those symbols.
    """

    alphabet: np.ndarray
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    decay: float

    @cached_property
    def _table(self) -> np.ndarray:
        return string_kernel.build_weight_table(
            self.landmarks, self.coefficients, self.decay
        )

    def margins(self, spellings: pa.Array) -> np.ndarray:
        """Return each word's maximum margin over its pieces: about 1 for insults, -1 otherwise."""
        pieces, piece_counts = _encode_word_pieces(spellings, self.alphabet)
        piece_scores = string_kernel.kernel_sums(pieces, self._table, self.decay)
        return arrays.reduce_runs(np.maximum, piece_scores, piece_counts) + self.bias

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_table"}


def tokenize_normalised(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation, joining s p e l l e d out words."""
    raw = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw.spellings), r"[^\pL\pN]+", ""
    )
    spellings, index = (
        encoded := normalised.dictionary_encode()
    ).dictionary, encoded.indices.to_numpy()
    index = index[raw.index]

    single_chars = np.flatnonzero((pc.utf8_length(spellings).to_numpy() == 1)[index])
    text_ids = np.searchsorted(np.cumsum(raw.counts), single_chars, "right")
    starts = arrays.run_starts(single_chars + text_ids - np.arange(len(single_chars)))
    sizes = np.diff(starts, append=len(single_chars))
    starts = single_chars[starts[sizes >= _MIN_SPELLED_OUT_LETTERS]]
    sizes = sizes[sizes >= _MIN_SPELLED_OUT_LETTERS]
    letters = arrays.to_list_array(
        spellings.take(index[arrays.concat_ranges(starts, sizes)]), sizes
    )
    index[starts] = len(spellings) + np.arange(len(starts))
    return Words(
        pa.concat_arrays([spellings, pc.binary_join(letters, "")]), index, raw.counts
    )


def score_word_toxicity(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return a log-likelihood ratio measuring each spelling's association with toxic texts.

    The score is 0 unless the word is over five times as frequent in toxic texts as in clean ones.
    """
    pairs = arrays.distinct(arrays.sizes_to_run_ids(words.counts) << 32 | words.index)
    word_ids = pairs & 0xFFFFFFFF
    in_toxic = is_toxic[pairs >> 32]
    prior = (in_toxic.sum() + 1) / (len(pairs) + 2)
    n_toxic, n_clean = (
        np.bincount(word_ids, mask, len(words.spellings))
        for mask in (in_toxic, ~in_toxic)
    )
    toxic_rate = (n_toxic + 0.01 * prior) / (n_toxic + n_clean + 0.01)
    log_ratio = n_toxic * np.log(toxic_rate / prior) + n_clean * np.log(
        (1 - toxic_rate) / (1 - prior)
    )
    return np.where(n_toxic * (1 - prior) > 5 * n_clean * prior, log_ratio, 0)


def fit_insult_svm(
    sentences: pa.Array,
    is_toxic: np.ndarray,
    n_landmarks: int,
    decay: float,
    cost: float,
) -> InsultSvm:
    """Train an SVM on labelled sentences. If no word scores as toxic, every margin is -1."""
    words = tokenize_normalised(sentences)
    alphabet = _most_frequent_characters(words)
    pieces, piece_counts = _encode_word_pieces(words.spellings, alphabet)
    in_toxic = np.repeat(is_toxic, words.counts)
    candidates = Words(words.spellings, words.index[in_toxic], words.counts[is_toxic])
    clean_counts = np.repeat(
        np.bincount(words.index[~in_toxic], minlength=len(piece_counts)), piece_counts
    )

    svm = InsultSvm(alphabet, pieces[:0], np.zeros(0), -1.0, decay)
    scores = np.repeat(score_word_toxicity(words, is_toxic), piece_counts)
    ranked = np.argsort(-clean_counts, kind="stable")
    negatives = clean_counts[:0]
    clean_landmarks = clean_counts[:0]
    for _ in range(_SOLVES if scores.any() else 0):
        witness_counts = np.bincount(
            _select_witnesses(candidates, piece_counts, scores), minlength=len(pieces)
        )
        witnesses = np.argsort(-witness_counts, kind="stable")[
            : np.count_nonzero(witness_counts)
        ]
        ranked = ranked[clean_counts[ranked] > 0]
        negatives = np.union1d(
            negatives, ranked[: _CLEAN_WORDS_PER_LANDMARK * n_landmarks]
        )
        new_landmarks = ranked[~np.isin(ranked, clean_landmarks)][
            : n_landmarks // _SOLVES
        ]
        clean_landmarks = np.append(new_landmarks, clean_landmarks)
        landmarks = pieces.take(
            np.append(witnesses[: n_landmarks // 2], clean_landmarks)[:n_landmarks]
        )

        examples = pieces.take(np.append(witnesses, negatives))
        projection = string_kernel.nystrom_map(landmarks, decay)
        features = string_kernel.kernel_matrix(examples, landmarks, decay) @ projection
        labels = np.repeat([1.0, -1.0], [len(witnesses), len(negatives)])
        weights = solve_svm(
            features,
            labels,
            cost * np.append(witness_counts[witnesses], clean_counts[negatives]),
        )
        svm = InsultSvm(
            alphabet, landmarks, projection @ weights[:-1], weights[-1], decay
        )
        scores = string_kernel.kernel_sums(pieces, svm._table, decay)
        ranked = np.argsort(-scores, kind="stable")
    return svm


def solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method; return the weights, with bias last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.ones(features.shape[1]), 1e-3)
    weights = np.zeros(design.shape[1])
    step_sizes = np.append(0, 0.7 ** np.arange(20))
    for _ in range(30):
        active = labels * (design @ weights) < 1
        weighted = design[active].T * costs[active]
        solution = np.linalg.solve(
            weighted @ design[active] + np.diag(ridge), weighted @ labels[active]
        )
        candidates = weights + np.outer(step_sizes, solution - weights)
        losses = (
            candidates**2 @ ridge
            + np.maximum(0, 1 - labels * (candidates @ design.T)) ** 2 @ costs
        )
        weights = candidates[losses.argmin()]
        if losses.min() > 0.999 * losses[0]:
            break
    return weights


def _select_witnesses(
    candidates: Words, piece_counts: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the index of the highest-scoring piece in each toxic sentence that has words."""
    piece_ids = arrays.concat_ranges(
        arrays.sizes_to_offsets(piece_counts)[candidates.index],
        piece_counts[candidates.index],
    )
    sentence_ids = np.repeat(
        arrays.sizes_to_run_ids(candidates.counts), piece_counts[candidates.index]
    )
    return piece_ids[
        np.lexsort([-scores[piece_ids], sentence_ids])[arrays.run_starts(sentence_ids)]
    ]


def _code_points(spellings: pa.Array) -> np.ndarray:
    text = arrays.flatten_bytes(spellings)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _most_frequent_characters(words: Words) -> np.ndarray:
    characters, counts = np.unique_counts(_code_points(words.spellings))
    return characters[np.argsort(-counts, kind="stable")[:_LETTERS]]


def _encode_word_pieces(
    spellings: pa.Array, alphabet: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Encode words as symbols with boundary markers; return the pieces and their count per word."""
    code_points = _code_points(spellings)
    lengths = pc.utf8_length(spellings).to_numpy() + 2
    symbol_map = (
        np.arange(max(code_points.max(initial=0), alphabet.max(initial=0)) + 1)
        % _LETTERS
    )
    symbol_map[alphabet] = np.arange(len(alphabet))
    offsets = arrays.sizes_to_offsets(lengths)
    symbols = np.ones(offsets[-1], np.uint8)
    symbols[offsets[:-1]] = 0
    symbols[arrays.concat_ranges(offsets[:-1] + 1, lengths - 2)] = (
        symbol_map[code_points] + 2
    )

    piece_counts = -(-np.maximum(lengths - _PIECE, 0) // _STRIDE) + 1
    word_ids = arrays.sizes_to_run_ids(piece_counts)
    sizes = np.minimum(lengths, _PIECE)[word_ids]
    starts = offsets[word_ids] + np.minimum(
        arrays.concat_ranges(0, piece_counts) * _STRIDE, lengths[word_ids] - sizes
    )
    pieces = arrays.unflatten_bytes(
        symbols[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )
    return pieces, piece_counts
