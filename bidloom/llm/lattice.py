"""Word segmentation lattice over the subword pieces of a unigram vocabulary.

See Kudo, "Subword regularization" (2018). Each word is prefixed with a space, and a piece can only
contain a space at its start. Every path through a text therefore passes through each word boundary,
and the text's probability is the product of its word probabilities.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from bidloom.llm.batches import positions_within_groups, run_slices

_POSITIONS_PER_STEP = 2**16
# Natural log penalty for an out-of-vocabulary byte, relative to the rarest piece.
_MISSING_BYTE_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 pieces and their natural log probabilities. `scores` has an extra final entry for end-of-text."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> Vocabulary:
        """Build a vocabulary from log weights, adding end-of-text and missing single bytes before normalising."""
        min_score = min(scores.values())
        all_scores = {
            bytes([byte]): min_score - _MISSING_BYTE_PENALTY for byte in range(256)
        } | dict(scores)
        valid_scores = {
            piece: score
            for piece, score in all_scores.items()
            if _lies_within_a_word(piece)
        }
        log_weights = np.array([*valid_scores.values(), min_score])
        return cls(tuple(valid_scores), log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load pieces and scores from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers (negated merge
        ranks), which are converted to probabilities proportional to 1 / rank, following Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls.from_scores(dict(zip(pieces, scores)))

    def reweighted(self, counts: np.ndarray) -> Vocabulary:
        """Return a copy rescored from `counts`. The current scores act as a prior worth one count per piece."""
        weights = counts + len(counts) * np.exp(self.scores)
        return replace(self, scores=np.log(weights / weights.sum()))


class Lattice:
    """The forward-backward algorithm in log space, vectorised over words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._scores = vocabulary.scores
        children, terminal_nodes = {}, []
        for piece in vocabulary.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        num_nodes = len(children) + 1
        self._child = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        self._child[list(children)] = list(children.values())
        self._piece = np.full(num_nodes, -1)
        self._piece[terminal_nodes] = np.arange(len(terminal_nodes))

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        data, sizes = _concat_words(words)
        return self._forward(data, positions_within_groups(sizes))[np.cumsum(sizes) - 1]

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `counts`."""
        data, sizes = _concat_words(words)
        depth = positions_within_groups(sizes)
        word_ends = np.cumsum(sizes) - 1
        alpha = self._forward(data, depth)
        beta = np.full(len(data), -np.inf)
        beta[word_ends] = np.log(counts) - alpha[word_ends]
        expected_counts = np.zeros(len(self._scores))
        for chunk_start in reversed(range(0, len(data), _POSITIONS_PER_STEP)):
            start, end, piece, layers = self._edges(data, depth, chunk_start)
            score = self._scores[piece]
            for layer in reversed(layers):
                np.logaddexp.at(beta, start[layer], beta[end[layer]] + score[layer])
            expected_counts += np.bincount(
                piece, np.exp(alpha[start] + score + beta[end]), len(expected_counts)
            )
        return expected_counts

    def _forward(self, data: np.ndarray, depth: np.ndarray) -> np.ndarray:
        alpha = np.where(depth == 0, 0.0, -np.inf)
        for chunk_start in range(0, len(data), _POSITIONS_PER_STEP):
            start, end, piece, layers = self._edges(data, depth, chunk_start)
            score = self._scores[piece]
            for layer in layers:
                np.logaddexp.at(alpha, end[layer], alpha[start[layer]] + score[layer])
        return alpha

    def _edges(self, data: np.ndarray, depth: np.ndarray, chunk_start: int) -> tuple:
        """Return the lattice edges that start in one chunk, grouped into layers by their depth in the word."""
        start = np.arange(
            chunk_start, min(len(data), chunk_start + _POSITIONS_PER_STEP)
        )
        node, edges = np.zeros_like(start), []
        for length in itertools.count(1):
            node = self._child[node << 8 | data[start + (length - 1)]]
            active = np.flatnonzero(node)
            start = start[active]
            node = node[active].astype(np.int64)
            piece = self._piece[node]
            matched = np.flatnonzero(piece >= 0)
            edges.append((start[matched], start[matched] + length, piece[matched]))
            if not len(start):
                break
        start, end, piece = map(np.concatenate, zip(*edges))
        layer = np.minimum(depth[start], start - chunk_start).astype(np.uint16)
        order = np.argsort(layer, kind="stable")
        return start[order], end[order], piece[order], list(run_slices(layer[order]))


def _concat_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the words into a byte buffer and return it with their padded sizes.

    Each word gets a leading space and a trailing line feed. No piece contains a line feed, so it
    serves as the word's final node.
    """
    words = words.cast(pa.binary())
    data = b"".join(pc.binary_join_element_wise(b" ", words, b"\n", b"").to_pylist())
    return (
        np.frombuffer(data, np.uint8),
        pc.binary_length(words).to_numpy().astype(np.int64) + 2,
    )


def _lies_within_a_word(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return piece == b" " or stripped.split() == [stripped]
