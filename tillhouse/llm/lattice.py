"""Subword segmentation lattices and the forward-backward algorithm over them.

A word's lattice has a node at each byte boundary and an arc for each matching vocabulary piece.
See Kudo, "Subword regularization" (2018).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import flatten_binary, bounds_to_segment_ids, find_run_bounds


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary stored as a trie, with the natural log of each piece's probability.

    Edge `i` has the key `256 * parent + byte` and leads to node `i + 1`; the root is node 0.
    `piece_at[i]` is the id of the piece that ends with that edge, or -1 if there is none.
    """

    edges: pd.Index
    piece_at: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Pieces":
        """Load the pieces and scores of a SentencePiece model, excluding special pieces.

        A unigram model's scores are log probabilities. A BPE model has integer scores that only
        rank its pieces; these are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(pd.Series(-scores).rank().to_numpy())
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls.of(dict(zip(pieces, scores)))

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Pieces":
        """Build a vocabulary from piece scores, normalizing them to log probabilities.

        Missing single bytes are added with the lowest score, so that any word can be segmented.
        """
        min_score = min(scores.values())
        scores = scores | {
            bytes([b]): min_score for b in range(256) if bytes([b]) not in scores
        }
        edges: dict[int, int] = {}
        terminal_edges = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_edges.append(node - 1)
        piece_at = np.full(len(edges), -1)
        piece_at[terminal_edges] = np.arange(len(terminal_edges))
        weights = np.array(list(scores.values()))
        return cls(
            pd.Index(list(edges)), piece_at, weights - np.logaddexp.reduce(weights)
        )


class Lattice:
    """Segmentation lattices for a batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        data, bounds = flatten_binary(words)
        # One symbol per node: the space, the word's bytes, and an end sentinel that matches no edge.
        symbols = np.insert(
            data.astype(np.int64),
            np.column_stack([bounds[:-1], bounds[1:]]).ravel(),
            np.tile([ord(" "), -(2**62)], len(words)),
        )
        self._bounds = bounds + 2 * np.arange(len(bounds))
        self._word = bounds_to_segment_ids(self._bounds)
        self._piece_count = len(pieces.log_weights)

        arc_batches = [np.zeros((3, 0), np.int64)]
        start = np.arange(len(symbols))
        node = 0
        length = 0
        while len(start):
            edge = pieces.edges.get_indexer(256 * node + symbols[start + length])
            matched = np.flatnonzero(edge >= 0)
            start = start[matched]
            node = edge[matched] + 1
            length = length + 1
            piece = pieces.piece_at[node - 1]
            terminal = np.flatnonzero(piece >= 0)
            arc_batches.append(
                np.stack([start[terminal], start[terminal] + length, piece[terminal]])
            )
        arcs = np.hstack(arc_batches)
        depth = arcs[0] - self._bounds[self._word[arcs[0]]]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._start, self._end, self._piece = arcs.take(order, axis=1)
        self._weight = pieces.log_weights[self._piece]
        # Arcs in a layer start at the same offset within their words, so none depends on another.
        self._layers = [
            slice(*span) for span in pairwise(find_run_bounds(depth[order]).tolist())
        ]

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._bounds[1:] - 1]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        forward = self._forward()
        backward = self._backward()
        word_ids = self._word[self._start]
        arc_log_probs = forward[self._start] + self._weight + backward[self._end]
        posteriors = np.exp(arc_log_probs - forward[self._bounds[1:] - 1][word_ids])
        return np.bincount(
            self._piece, posteriors * word_counts[word_ids], self._piece_count
        )

    def _forward(self) -> np.ndarray:
        log_alpha = np.full(self._bounds[-1], -np.inf)
        log_alpha[self._bounds[:-1]] = 0
        for layer in self._layers:
            end = self._end[layer]
            log_alpha[end] = np.logaddexp(
                log_alpha[end], log_alpha[self._start[layer]] + self._weight[layer]
            )
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = np.full(self._bounds[-1], -np.inf)
        log_beta[self._bounds[1:] - 1] = 0
        for layer in reversed(self._layers):
            np.logaddexp.at(
                log_beta,
                self._start[layer],
                log_beta[self._end[layer]] + self._weight[layer],
            )
        return log_beta
