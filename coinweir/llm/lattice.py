"""Subword segmentation lattices, with forward-backward inference vectorized over batches of words."""

from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coinweir.llm.words import get_text_indices


def read_pieces(path: str | Path) -> list[bytes]:
    """Read a SentencePiece vocabulary, replacing the word boundary marker with a space and adding byte fallbacks."""
    model = SentencePieceProcessor(model_file=str(path))
    special_token_checks = model.is_control, model.is_unknown, model.is_byte
    regular_ids = (
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_token_checks)
    )
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in regular_ids
    }
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


class PieceTrie:
    """A byte trie stored in three arrays. Node 0 is the root, and each node's children have consecutive ids."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda key: (len(key), key))
            )
        }
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        # Set one bit per (node, byte) transition. Its rank among the set bits gives the child's id.
        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        self._bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(
            self._bits, transitions >> 6, np.uint64(1) << (transitions & 63)
        )
        popcounts = np.bitwise_count(self._bits)
        self._children_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def step(
        self, nodes: np.ndarray, byte_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``nodes`` that have a transition for their byte, and the resulting child nodes."""
        slots = 4 * nodes + (byte_values >> 6)
        shifted_bits = self._bits[slots] << (63 - (byte_values & 63))
        matched_indices = np.flatnonzero(shifted_bits.view(np.int64) < 0)
        return matched_indices, self._children_before[
            slots[matched_indices]
        ] + np.bitwise_count(shifted_bits[matched_indices])


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per piece match.

    Each word is prefixed with a space, which marks the start of a word in the vocabulary.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        # 0xFF never occurs in UTF-8, so as a delimiter it stops multi-byte pieces from spanning two words.
        delimited_words = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), b"\xff", b""
        )
        self._bounds = np.concatenate(
            [[0], np.cumsum(pc.binary_length(delimited_words).to_numpy())]
        )
        byte_values = np.frombuffer(
            delimited_words.buffers()[2], np.uint8, self._bounds[-1]
        )
        self._word_at = get_text_indices(self._bounds)
        self._depths = np.arange(len(byte_values)) - self._bounds[self._word_at]

        starts = np.flatnonzero(byte_values != 0xFF)
        nodes = np.zeros_like(starts)
        length = 0
        edges = []
        while len(starts):
            matched_indices, nodes = trie.step(nodes, byte_values[starts + length])
            starts = starts[matched_indices]
            length = length + 1
            piece_ids = trie.piece_at[nodes]
            piece_starts = starts[piece_ids >= 0]
            edges.append(
                (piece_starts, piece_starts + length, piece_ids[piece_ids >= 0])
            )
        self._starts, self._ends, self.pieces = map(np.concatenate, zip(*edges))

    @property
    def words(self) -> np.ndarray:
        """The word index of each edge."""
        return self._word_at[self._starts]

    @staticmethod
    def _sweep(
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute the log of the total probability of all paths to each node, level by level across all words."""
        order = np.argsort(levels[targets] * len(levels) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        log_probs = log_probs.take(order, axis=0)
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        unique_targets = targets[edge_offsets[:-1]]
        node_log_probs = np.zeros((len(levels), *log_probs.shape[1:]))
        for start, end in pairwise(
            np.flatnonzero(
                np.diff(levels[unique_targets], prepend=-1, append=-1)
            ).tolist()
        ):
            edges = slice(edge_offsets[start], edge_offsets[end])
            incoming_log_probs = (
                node_log_probs.take(sources[edges], axis=0) + log_probs[edges]
            )
            node_log_probs[unique_targets[start:end]] = np.logaddexp.reduceat(
                incoming_log_probs, edge_offsets[start:end] - edge_offsets[start]
            )
        return node_log_probs

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations with the forward algorithm.

        ``log_probs`` has one row per edge.
        """
        return self._sweep(self._starts, self._ends, self._depths, log_probs)[
            self._bounds[1:] - 1
        ]

    def usage(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability with the forward-backward algorithm."""
        forward = self._sweep(self._starts, self._ends, self._depths, log_probs)
        backward = self._sweep(
            self._ends, self._starts, self._depths.max() - self._depths, log_probs
        )
        return np.exp(
            forward[self._starts]
            + log_probs
            + backward[self._ends]
            - backward[self._bounds[self.words]]
        )
