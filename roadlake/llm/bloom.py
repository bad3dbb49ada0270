"""A log-frequency Bloom filter: approximate counts for 64-bit keys in a few bytes each.

Each count is quantized to a level on a logarithmic scale, and the key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. Apart from quantization error,
counts are never underestimated, and the probability of overestimating by n levels decays
exponentially with n.

The filter is blocked: all bits of a probe share one 64-bit word, so it takes one memory access.
"""

import numpy as np

from roadlake.llm.arrays import mix64

# Precomputed masks of four random bits. A probe combines two, which is faster than generating bits.
_BIT_PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << (mix64(np.arange(4 * 4096)) & 63).reshape(4, -1)
)


def level_counts(base: float) -> np.ndarray:
    """Return the count for each level, growing by a factor of `base` and by at least 1."""
    counts = [0]
    while counts[-1] < 2**56:
        counts.append(max(counts[-1] + 1, round(counts[-1] * base)))
    return np.array(counts)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, base: float, bits_per_entry: int
) -> bytes:
    """Build a filter sized to its entries, so the error rate is independent of their number."""
    scale = level_counts(base)
    levels = np.searchsorted((scale[:-1] + scale[1:]) / 2, counts)
    words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, "<u8")
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
    return words.tobytes()


def lookup_counts(
    filter_bytes: bytes, keys: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Estimate each key's count on the `scale` from `level_counts`; almost always 0 if absent."""
    words = np.frombuffer(filter_bytes, "<u8")
    levels = np.zeros(len(keys), np.intp)
    active_indices = np.arange(len(keys))
    for level in range(len(scale) - 1):
        word_indices, masks = _probe(keys, level, len(words))
        hits = np.flatnonzero(words.take(word_indices) & masks == masks)
        if not len(hits):
            break
        keys = keys.take(hits)
        active_indices = active_indices.take(hits)
        levels[active_indices] = level + 1
    return scale[levels]


def _probe(keys: np.ndarray, level: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + np.uint64(level))
    word_indices = ((hashes >> 32) * np.uint64(n_words) >> 32).view(np.int64)
    bits = hashes.view(np.int64)
    return word_indices, _BIT_PATTERNS.take(bits & 0xFFF) | _BIT_PATTERNS.take(
        bits >> 12 & 0xFFF
    )
