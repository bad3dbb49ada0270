"""N-best segmentation of texts into vocabulary pieces.

The lattice has a node at every byte and an edge for every matching piece. A forward Viterbi pass
computes the best score for reaching each node. A backward A* search then uses those scores as its
heuristic. The heuristic is exact, so complete paths are produced best first.

No edge spans two bytes that are never adjacent in a piece, so a text splits into roughly word-sized
chunks, and only the distinct chunks of a batch need a lattice. The N best paths differ from the best
only in the N - 1 chunks with the smallest gap to their second-best score, so only those are searched.
"""

import heapq
from collections.abc import Iterator
from functools import cache
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadlake.llm import arrays

NO_PIECE = -1
_DEAD, _ROOT = 0, 1


class PieceTrie(NamedTuple):
    """A byte trie of vocabulary pieces, used to build the lattice.

    `children` is indexed by node and byte, `piece` by node. `joined` marks the byte pairs that an
    edge may span. `fallback` maps each byte to the piece used for out-of-vocabulary characters.
    `scores` holds log probabilities, with a trailing negative infinity for `NO_PIECE`.
    """

    children: np.ndarray
    piece: np.ndarray
    joined: np.ndarray
    fallback: np.ndarray
    scores: np.ndarray


class Segmentations(NamedTuple):
    """Flattened piece `ids`, with `sizes` and `scores` per path and path `counts` per text."""

    ids: np.ndarray
    sizes: list[int]
    scores: list[float]
    counts: list[int]


def build_trie(pieces: pa.Array, fallback: np.ndarray, scores: np.ndarray) -> PieceTrie:
    """Build a byte trie of the pieces, level by level. Empty pieces are never matched."""
    data, offsets = arrays.flatten_bytes(pieces)
    lengths = np.diff(offsets)
    nodes = np.full(len(pieces), _ROOT)
    transitions = np.zeros(0, np.int64)
    for depth in range(lengths.max()):
        active = np.flatnonzero(lengths > depth)
        new_transitions, child_ids = np.unique_inverse(
            nodes[active] * 256 + data[offsets[active] + depth]
        )
        nodes[active] = _ROOT + 1 + len(transitions) + child_ids
        transitions = np.append(transitions, new_transitions)

    n_nodes = _ROOT + 1 + len(transitions)
    children = np.zeros(n_nodes * 256, np.min_scalar_type(n_nodes))
    children[transitions] = np.arange(_ROOT + 1, n_nodes)
    piece_by_node = np.full(n_nodes, NO_PIECE, np.int32)
    piece_by_node[nodes[lengths > 0]] = np.flatnonzero(lengths > 0)

    joined = np.zeros((256, 256), bool)
    joined[:, _is_continuation_byte(np.arange(256))] = True
    same_piece = np.diff(arrays.sizes_to_run_ids(lengths)) == 0
    joined[data[:-1][same_piece], data[1:][same_piece]] = True
    return PieceTrie(
        children, piece_by_node, joined.ravel(), fallback, np.append(scores, -np.inf)
    )


def best_segmentations(trie: PieceTrie, texts: pa.Array, n_best: int) -> Segmentations:
    """Return up to `n_best` distinct paths per text, best first. An empty text has one path."""
    data, offsets = arrays.flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = arrays.unflatten_bytes(data, boundaries).dictionary_encode()
    chunks = encoded.indices.to_numpy()
    chunk_offsets = np.searchsorted(boundaries, offsets).tolist()

    lattice = _Lattice(trie, encoded.dictionary)
    paths, score_gaps = lattice.best_paths()
    best = paths.take(encoded.indices)
    best_ids = best.values.to_numpy()
    id_offsets = best.offsets.to_numpy()
    best_scores = arrays.reduce_runs(
        np.add, lattice.forward[lattice.ends][chunks], np.diff(chunk_offsets)
    )
    score_gaps = score_gaps[chunks]

    parts = [best_ids[:0]]
    sizes = []
    scores = []
    counts = []
    for chunk_start, chunk_end, best_score in zip(
        chunk_offsets, chunk_offsets[1:], best_scores.tolist()
    ):
        candidates = chunk_start + _top_k_smallest(
            score_gaps[chunk_start:chunk_end], n_best - 1
        )
        bounds = id_offsets[
            [
                chunk_start,
                *np.column_stack([candidates, candidates + 1]).flat,
                chunk_end,
            ]
        ].tolist()
        fixed = [best_ids[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        results = list(islice(lattice.search(chunks[candidates]), n_best))
        counts.append(len(results))
        for loss, chunk_paths in results:
            path = [
                fixed[0],
                *(part for pair in zip(chunk_paths, fixed[1:]) for part in pair),
            ]
            parts += path
            sizes.append(sum(map(len, path)))
            scores.append(best_score - loss)
    return Segmentations(np.concatenate(parts, dtype=np.int32), sizes, scores, counts)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _top_k_smallest(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest costs, breaking ties by lowest index."""
    if len(costs) <= k:
        return np.arange(len(costs))
    candidates = np.flatnonzero(costs <= np.partition(costs, k)[k])
    return np.sort(candidates[np.argsort(costs[candidates], kind="stable")[:k]])


class _Lattice:
    """Lattices for a batch of chunks, with each chunk's node range given by `starts` and `ends`.

    `edges[node, n]` is the piece of n + 1 bytes that ends at the node, and `forward[node]` is the
    score of the best path to it from the start of its chunk.
    """

    def __init__(self, trie: PieceTrie, chunks: pa.Array):
        data, offsets = arrays.flatten_bytes(chunks)
        self.scores = trie.scores
        self.starts = offsets[:-1] + np.arange(len(chunks))
        self.ends = self.starts + np.diff(offsets)
        self.edges = self._match(trie, data, offsets)
        self.forward, self._best_length, self._runner_up = self._viterbi()

    @staticmethod
    def _match(trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        chunk_ids = arrays.sizes_to_run_ids(np.diff(offsets))
        end_nodes = np.arange(len(data)) + chunk_ids + 1
        has_next = np.append(np.diff(chunk_ids) == 0, False)
        columns = []
        positions = np.arange(len(data))
        states = np.full(len(data), _ROOT)
        while len(positions) or len(columns) < 4:
            states = trie.children.take(states * 256 + data[positions]).astype(np.intp)
            columns.append((end_nodes[positions], trie.piece[states]))
            active = (states != _DEAD) & has_next[positions]
            positions = positions[active] + 1
            states = states[active]
        edges = np.full((len(data) + len(offsets), len(columns)), NO_PIECE, np.int32)
        for column, (nodes, pieces) in enumerate(columns):
            edges[nodes, column] = pieces

        is_char_start = ~_is_continuation_byte(data)
        is_char_start[offsets[:-1]] = True
        char_widths = np.diff(np.flatnonzero(is_char_start), append=len(data))
        char_pieces = edges[
            end_nodes[np.cumsum(char_widths) - 1], np.minimum(char_widths, 4) - 1
        ]
        is_unknown = np.repeat(
            (char_pieces == NO_PIECE) | (char_widths > 4), char_widths
        )
        edges[end_nodes[is_unknown], 0] = trie.fallback[data[is_unknown]]
        return edges

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score, best incoming edge length, and runner-up score."""
        forward, runner_up = np.zeros((2, len(self.edges)))
        best_length = np.zeros(len(self.edges), np.intp)
        nodes = self.starts + 1
        ends = self.ends
        lengths = np.array([1])
        while len(nodes):
            path_scores = self.scores[self.edges[nodes, : len(lengths)]]
            path_scores += forward[nodes[:, None] - lengths]
            best = np.arange(len(nodes)), path_scores.argmax(axis=1)
            forward[nodes], best_length[nodes] = path_scores[best], lengths[best[1]]
            path_scores[best] = -np.inf
            runner_up[nodes] = path_scores[best[0], path_scores.argmax(axis=1)]
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
            lengths = np.arange(1, min(len(lengths) + 1, self.edges.shape[1]) + 1)
        return forward, best_length, runner_up

    def best_paths(self) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces of each chunk's best path and the score gap to its second-best path."""
        piece_by_node = np.full(len(self.edges), NO_PIECE, np.int32)
        score_gaps = np.full(len(self.ends), np.inf)
        chunks = np.arange(len(self.ends))
        nodes = self.ends
        while len(nodes):
            piece_by_node[nodes] = self.edges[nodes, self._best_length[nodes] - 1]
            node_gaps = self.forward[nodes] - self._runner_up[nodes]
            score_gaps[chunks] = np.minimum(score_gaps[chunks], node_gaps)
            nodes = nodes - self._best_length[nodes]
            unfinished = nodes > self.starts[chunks]
            chunks = chunks[unfinished]
            nodes = nodes[unfinished]
        path_nodes = np.flatnonzero(piece_by_node != NO_PIECE)
        sizes = np.diff(np.searchsorted(path_nodes, self.ends, "right"), prepend=0)
        return arrays.to_list_array(piece_by_node[path_nodes], sizes), score_gaps

    def search(self, chunks: np.ndarray) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield (loss, pieces per chunk) for paths through the concatenated chunks, best first.

        A hypothesis is a path from a node to the end. Its loss is the score gap to the best path
        once the node's forward score is added. Ties prefer the longest hypothesis, to keep the
        search from fanning out, and then the one that Viterbi chose.
        """
        starts = self.starts[chunks].tolist()
        ends = [*self.ends[chunks].tolist(), 0]
        incoming, counter = cache(self._incoming), count()
        heap = [(0.0, len(chunks) - 1, ends[len(chunks) - 1], 0, None)]
        while heap:
            loss, chunk_index, node, _, tail = heapq.heappop(heap)
            while chunk_index >= 0:
                hypotheses = []
                for cost, length, piece in incoming(node):
                    at_start = node - length == starts[chunk_index]
                    next_state = (
                        (chunk_index - 1, ends[chunk_index - 1])
                        if at_start
                        else (chunk_index, node - length)
                    )
                    hypotheses.append(
                        (
                            loss + cost,
                            *next_state,
                            next(counter),
                            (chunk_index, piece, tail),
                        )
                    )
                # Skip the heap for the best edge: it adds no loss, so it would be popped next.
                _, chunk_index, node, _, tail = hypotheses[0]
                for hypothesis in hypotheses[1:]:
                    heapq.heappush(heap, hypothesis)
            pieces: list[list[int]] = [[] for _ in starts]
            while tail:
                chunk_index, piece, tail = tail
                pieces[chunk_index].append(piece)
            yield loss, pieces

    def _incoming(self, node: int) -> list[tuple[float, int, int]]:
        """Return (loss, length, piece) for each reachable incoming edge of a node, best first."""
        forward = self.forward.item
        score = self.scores.item
        return sorted(
            (forward(node) - (score(piece) + forward(node - length)), length, piece)
            for length, piece in enumerate(self.edges[node].tolist(), 1)
            if piece != NO_PIECE and forward(node - length) > -np.inf
        )
