"""Gap-weighted subsequence kernel for short strings, with Nystrom feature approximation.

A string's features are its subsequences of `ORDER` symbols. Each occurrence is weighted by `decay`
raised to the number of skipped symbols, so an inserted character weakens a match without breaking
it. The kernel is the cosine similarity of two feature vectors.

A weighted sum of kernels is linear in these features, so it can be precomputed as a lookup table
with one entry per possible subsequence. Evaluation cost is then independent of the landmark count.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadlake.llm import arrays

ORDER = 4
SYMBOLS = 42

_FEATURES_PER_BATCH = 2**17


class Features(NamedTuple):
    """Subsequence features for a batch of equal-length strings.

    Attributes:
        rows: The input row index of each string.
        codes: The subsequence codes, with one column per string.
        weights: The gap weights, shared by all strings in the batch.
        norms: The norm of each string's feature vector.
    """

    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    norms: np.ndarray


def kernel_matrix(strings: pa.Array, landmarks: pa.Array, decay: float) -> np.ndarray:
    """Compute the kernel matrix between binary symbol strings. Strings shorter than `ORDER` score 0."""
    landmark_codes, columns, values = _build_sparse_features(landmarks, decay)
    counts = np.bincount(landmark_codes, minlength=SYMBOLS**ORDER)
    offsets = arrays.sizes_to_offsets(counts)
    matrix = np.zeros((len(strings), len(landmarks)), np.float32)
    for rows, string_codes, weights, norms in _extract_features(strings, decay):
        feature_indices, string_indices = np.nonzero(counts[string_codes])
        code = string_codes[feature_indices, string_indices]
        match = arrays.sizes_to_run_ids(counts[code])
        entry = arrays.concat_ranges(offsets[code], counts[code])
        flat_indices = string_indices[match] * len(landmarks) + columns[entry]
        sums = np.bincount(
            flat_indices,
            weights[feature_indices[match]] * values[entry],
            matrix[rows].size,
        )
        matrix[rows] = sums.reshape(len(rows), -1) / norms[:, None]
    return matrix


def nystrom_map(landmarks: pa.Array, decay: float) -> np.ndarray:
    """Return the matrix that projects landmark kernel values to orthonormal coordinates."""
    eigvals, eigvecs = np.linalg.eigh(
        kernel_matrix(landmarks, landmarks, decay).astype(np.float64)
    )
    return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )


def build_weight_table(
    landmarks: pa.Array, coefficients: np.ndarray, decay: float
) -> np.ndarray:
    """Build the lookup table that `kernel_sums` uses to compute a weighted sum of landmark kernels."""
    codes, columns, values = _build_sparse_features(landmarks, decay)
    return np.bincount(codes, values * coefficients[columns], SYMBOLS**ORDER).astype(
        np.float32
    )


def kernel_sums(
    strings: pa.Array, weight_table: np.ndarray, decay: float
) -> np.ndarray:
    """Compute each string's weighted sum of kernels from the precomputed `weight_table`."""
    sums = np.zeros(len(strings))
    for rows, codes, weights, norms in _extract_features(strings, decay):
        sums[rows] = weights @ weight_table.take(codes) / norms
    return sums


def _extract_features(strings: pa.Array, decay: float) -> Iterator[Features]:
    data, offsets = arrays.flatten_bytes(strings)
    lengths = np.diff(offsets)
    for length in arrays.distinct(lengths[lengths >= ORDER]):
        positions = np.array(list(combinations(range(length), ORDER))).T
        weights = np.float32(decay) ** (
            positions[-1] - positions[0] + 1 - ORDER
        ).astype(np.float32)
        rows = np.flatnonzero(lengths == length)
        for chunk in arrays.slices(
            np.full(len(rows), len(weights) + length**2), _FEATURES_PER_BATCH
        ):
            symbols = data[offsets[rows[chunk]] + np.arange(length)[:, None]].astype(
                np.int32
            )
            pairs = symbols[:, None] * SYMBOLS + symbols
            codes = (pairs * SYMBOLS**2)[positions[0], positions[1]] + pairs[
                positions[2], positions[3]
            ]
            yield Features(rows[chunk], codes, weights, _compute_norms(symbols, decay))


def _compute_norms(symbols: np.ndarray, decay: float) -> np.ndarray:
    """Compute feature vector norms from each string's self-kernel using dynamic programming."""
    gaps = np.subtract.outer(np.arange(len(symbols)), np.arange(len(symbols))) - 1
    gap_weights = np.tril(decay ** np.abs(gaps), -1).astype(np.float32)
    dp = matches = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(ORDER - 1):
        dp = matches * (gap_weights @ np.tensordot(gap_weights, dp, 1))
    return np.sqrt(dp.sum(axis=(0, 1)))


def _build_sparse_features(
    strings: pa.Array, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized features in COO format as (code, string index, value) arrays, sorted by code."""
    keys = [np.zeros(0, np.int64)]
    values = [np.zeros(0)]
    for rows, codes, weights, norms in _extract_features(strings, decay):
        keys.append((codes.astype(np.int64) << 32 | rows).ravel())
        values.append(np.outer(weights, 1 / norms).ravel())
    keys, inverse = np.unique_inverse(np.concatenate(keys))
    return keys >> 32, keys & 0xFFFFFFFF, np.bincount(inverse, np.concatenate(values))
