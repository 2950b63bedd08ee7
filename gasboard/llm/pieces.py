"""A SentencePiece vocabulary, and the lattice of all segmentations of words into its pieces."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gasboard.llm.arrays import sizes_to_offsets, concat_ranges
from gasboard.llm.texts import utf8_bytes

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

WORD_END = -1


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice: nodes are byte positions, and edges are the pieces starting there.

    The outgoing edges of node ``i`` are ``first_edge[i]`` up to ``first_edge[i + 1]``. ``log_prob``
    is an edge's log probability given its source node, with each segmentation weighted by the
    product of its piece probabilities. The ``target`` of a word's last piece is ``WORD_END``.
    """

    first_edge: np.ndarray
    source: np.ndarray
    target: np.ndarray
    n_bytes: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray


class PieceModel:
    """The vocabulary of a ``.model`` file, with probabilities raised to the power ``sharpness``.

    A unigram model provides the probabilities. A BPE model only ranks its pieces, so their
    probabilities are derived from Zipf's law. The instance stores the serialized model.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        self._definition = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._definition)
        self._unknown_id = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        surfaces, normal_ids, byte_ids = [], [], {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    normal_ids.append(piece_id)
        if any(b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids):
            raise ValueError(
                f"{path} has pieces that reach from one word into the next"
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )

        scores = np.array(processor.get_score(normal_ids))
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores[np.argsort(-scores, kind="stable")] = np.log(zipf / zipf.sum())
        self.log_probs = np.full(len(surfaces), sharpness * scores.min())
        self.log_probs[normal_ids] = sharpness * scores

        # Build a trie: the (node, byte) transition at position i of the index leads to node i + 1.
        # Node 0 is the root.
        transitions, terminal_nodes = {}, []
        for piece_id in normal_ids:
            node = 0
            for byte in surfaces[piece_id]:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = normal_ids

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def normalize(self, texts: list[str]) -> pa.Array:
        """Apply the model's normalization, which usually prepends a space to each text."""
        normalized = map(self._library.normalize, texts)
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )

    def merge_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids in each sequence into one, as SentencePiece does."""
        if len(self._byte_ids):
            return ids, offsets
        keep_mask = np.ones(len(ids) + 1, bool)
        is_known = ids != self._unknown_id
        keep_mask[1:-1] = is_known[1:] | is_known[:-1]
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode id sequences to text. Out-of-range ids decode as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, starts = utf8_bytes(self._surfaces.take(ids))
        dummy_prefix = b" " * self._adds_space
        byte_strings = (
            data[start:stop] for start, stop in pairwise(starts[offsets].tolist())
        )
        return [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in byte_strings
        ]

    def _matches(self, byte_values: np.ndarray, remaining: np.ndarray) -> list[tuple]:
        """Return the edges as ``(n_bytes, sources, pieces)`` groups, each with unique sources."""
        char_starts = np.flatnonzero(byte_values >> 6 != 2)
        oov_sizes = np.zeros(len(byte_values), np.uint8)
        oov_sizes[char_starts] = np.diff(char_starts, append=len(byte_values))
        groups = []
        sources = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        for n_bytes in count(1):
            nodes = (
                self._steps.get_indexer(
                    nodes << 8 | byte_values[sources + (n_bytes - 1)]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            groups.append((n_bytes, matched := sources[terminal], pieces[terminal]))
            oov_sizes[matched[oov_sizes[matched] == n_bytes]] = 0
            active = np.flatnonzero((nodes > 0) & (remaining[sources] > n_bytes))
            if not len(active):
                break
            sources, nodes = sources[active], nodes[active]

        # Out-of-vocabulary characters use byte fallback if available, otherwise the unknown piece.
        oov_starts = np.flatnonzero(oov_sizes)
        if len(self._byte_ids):
            sources = concat_ranges(oov_starts, oov_sizes[oov_starts].astype(np.int64))
            return [(1, sources, self._byte_ids[byte_values[sources]]), *groups]
        unknown = [
            (n, oov_starts[oov_sizes[oov_starts] == n], self._unknown_id)
            for n in range(1, 5)
        ]
        return unknown + groups

    def lattice(self, data: bytes, offsets: np.ndarray) -> Lattice:
        """Build the lattice of the words that start at ``offsets`` in ``data``."""
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        remaining = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        groups = self._matches(np.frombuffer(data, np.uint8), remaining)
        degrees = np.bincount(
            np.concatenate([group[1] for group in groups]), minlength=len(data)
        )
        first_edge = sizes_to_offsets(degrees)
        sizes, pieces = np.empty((2, first_edge[-1]), np.int32)
        next_edge = first_edge.copy()
        for n_bytes, sources, matched in reversed(groups):
            edges = next_edge[sources]
            sizes[edges], pieces[edges], next_edge[sources] = (
                n_bytes,
                matched,
                edges + 1,
            )
        sources = np.repeat(np.arange(len(data), dtype=np.int32), degrees)
        bytes_to_end = np.repeat(remaining, degrees)
        targets = np.where(sizes < bytes_to_end, sources + sizes, WORD_END)

        # Backward algorithm: sum the probabilities of all paths from each node to its word's end.
        log_probs = self.log_probs[pieces]
        log_beta = np.zeros(len(data) + 1)
        nodes = np.flatnonzero(degrees)
        nodes = nodes[np.argsort(remaining[nodes], kind="stable")]
        for layer in np.split(nodes, np.flatnonzero(np.diff(remaining[nodes])) + 1):
            fan_out = degrees[layer]
            edges = concat_ranges(first_edge[layer], fan_out)
            starts = sizes_to_offsets(fan_out)[:-1]
            scores = log_probs[edges] + log_beta[targets[edges]]
            max_scores = np.maximum.reduceat(scores, starts)
            sums = np.add.reduceat(
                np.exp(scores - np.repeat(max_scores, fan_out)), starts
            )
            log_beta[layer] = max_scores + np.log(sums)
            log_probs[edges] = scores - np.repeat(log_beta[layer], fan_out)
        return Lattice(first_edge, sources, targets, sizes, pieces, log_probs)
