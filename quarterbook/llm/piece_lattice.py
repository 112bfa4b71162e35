"""SentencePiece segmentation as a best-path search in the max-plus semiring, using NumPy.

The lattice of a text contains every occurrence of every vocabulary piece. For a unigram model, an
edge's weight is the piece's score. For a BPE model, it is 0 if the piece and its predecessor would
remain separate tokens after merging, and -inf otherwise: the BPE encoding is the only path on
which all adjacent pieces remain separate. The same algorithm therefore handles both model types.

The state at a text position is the piece covering the preceding character. A span of text can
then be represented as a transfer matrix from its entry states to its exit states.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_texts_by_bytes,
)
from quarterbook.llm.piece_merges import BpeMergeRules

# Subtracted from a unigram model's minimum score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

_LATTICE_BYTES = 128 * 1024
_CODE_POINT_BITS = 21


class _ViterbiPaths(NamedTuple):
    """Best score and last piece (backpointer) per span and position, with each span's offset."""

    best: np.ndarray
    last: np.ndarray
    origins: np.ndarray


class ViterbiSegmenter:
    """Best-path segmenter. ``pieces`` maps the text of each regular piece to its ID and score."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        merges: bool,
        unknown: int,
        byte_ids: list[int],
    ):
        vocab_size = 1 + max(unknown, *(piece_id for piece_id, _ in pieces.values()))
        self._unknown = unknown
        self._byte_ids = np.array(byte_ids, np.int32)
        self._merges = BpeMergeRules(pieces, vocab_size) if merges else None
        self._lengths = np.ones(vocab_size, np.int64)
        self._scores = np.full(
            vocab_size, min(score for _, score in pieces.values()) - UNKNOWN_PENALTY
        )
        nodes, keys = {"": -1}, []
        for text, (piece_id, score) in pieces.items():
            self._lengths[piece_id], self._scores[piece_id] = len(text), score
            for length in range(1, len(text) + 1):
                if text[:length] not in nodes:
                    nodes[text[:length]] = len(keys)
                    parent = nodes[text[: length - 1]]
                    keys.append(parent << _CODE_POINT_BITS | ord(text[length - 1]))
        self._trie = pd.Index(keys, dtype=np.int64)
        self._node_pieces = np.array(
            [pieces.get(text, (-1,))[0] for text in nodes if text]
        )
        self.longest = int(self._lengths.max())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs on the best path through each normalized text."""
        batch_slices = slice_texts_by_bytes(texts, _LATTICE_BYTES)
        return pa.concat_arrays(
            [self._encode(texts[batch_slice]) for batch_slice in batch_slices]
        )

    def transfer(
        self, text: str, begin: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transfer matrix of ``text[begin:end]`` and each exit state's overhang.

        The overhang is the number of characters by which the state's piece extends past ``end``.
        ``text`` must include ``longest`` characters of context on each side, where available.
        The matrix is exact up to an additive constant: the score shared by all paths is omitted.
        """
        lattice = self._lattice(text, np.array([0, len(text)]))
        entry_ends, entry_pieces = self._states(lattice, begin)
        exit_ends, exit_pieces = self._states(lattice, end)
        cut_points = _find_cut_points(lattice)
        cut_points = cut_points[(cut_points > begin) & (cut_points < end)]
        prefix_scores = np.zeros(1)
        if len(cut_points):
            paths = self._forward(
                lattice, entry_ends, cut_points[0] - entry_ends, entry_pieces
            )
            prefix_scores = paths.best[paths.origins + cut_points[0] - entry_ends]
            entry_ends = cut_points[-1:]
            entry_pieces = self._unknown
        paths = self._forward(lattice, entry_ends, end - entry_ends, entry_pieces)
        exit_indices = (paths.origins - entry_ends)[:, None] + exit_ends
        scores = np.where(
            paths.last[exit_indices] == exit_pieces, paths.best[exit_indices], -np.inf
        )
        return prefix_scores[:, None] + scores, exit_ends - end

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        joined = "".join(texts.to_numpy(zero_copy_only=False))
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        lattice = self._lattice(joined, offsets)
        cut_points = _find_cut_points(lattice)
        starts = cut_points[:-1]
        remaining = np.diff(cut_points)
        _, backpointers, span_offsets = self._forward(
            lattice, starts, remaining, self._unknown
        )
        ids = np.full(len(joined), -1, np.int32)
        while len(starts):
            pieces = backpointers[span_offsets + remaining]
            remaining = remaining - self._lengths[pieces]
            ids[starts + remaining] = pieces
            starts = starts[remaining > 0]
            span_offsets = span_offsets[remaining > 0]
            remaining = remaining[remaining > 0]
        if len(self._byte_ids):
            ids, offsets = self._spell_unknown(joined, ids, offsets)
        return to_list_array(ids[ids >= 0], lengths_to_offsets(ids >= 0)[offsets])

    def _spell_unknown(
        self, text: str, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, reindexing IDs and offsets by UTF-8 byte."""
        encoded = np.frombuffer(text.encode(), np.uint8)
        is_lead_byte = encoded & 0xC0 != 0x80
        ids = ids[np.cumsum(is_lead_byte) - 1]
        ids = np.where(
            ids == self._unknown,
            self._byte_ids[encoded],
            np.where(is_lead_byte, ids, -1),
        )
        return ids, np.append(np.flatnonzero(is_lead_byte), len(encoded))[offsets]

    def _lattice(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Build a [position, length - 1] table of piece IDs, or -1. No piece crosses an offset."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        text_ends = offsets[1:][offsets_to_parent_indices(offsets)]
        lattice = np.full((len(code_points), self.longest), -1, np.int32)
        positions = np.arange(len(code_points))
        nodes = np.full(len(code_points), -1)
        for depth in range(self.longest):
            nodes = self._trie.get_indexer(
                nodes << _CODE_POINT_BITS | code_points[positions + depth]
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            lattice[positions, depth] = self._node_pieces[nodes]
            can_extend = positions + depth + 1 < text_ends[positions]
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        lattice[lattice[:, 0] < 0, 0] = self._unknown
        return lattice

    def _states(
        self, lattice: np.ndarray, position: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and IDs of pieces covering the character before ``position``."""
        if position == 0:
            return np.array([0]), np.array([self._unknown])
        starts = np.arange(max(0, position - self.longest), position)
        ends = starts[:, None] + np.arange(1, self.longest + 1)
        covers_char = (lattice[starts] >= 0) & (ends >= position)
        return ends[covers_char], lattice[starts][covers_char]

    def _forward(
        self,
        lattice: np.ndarray,
        starts: np.ndarray,
        span_lengths: np.ndarray,
        entry_pieces,
    ) -> _ViterbiPaths:
        """Run the Viterbi forward pass over a batch of spans, each from its entry piece."""
        span_offsets = lengths_to_offsets(span_lengths + self.longest)
        best_scores = np.full(span_offsets[-1], -np.inf)
        backpointers = np.full(span_offsets[-1], self._unknown, np.int32)
        span_offsets = span_offsets[:-1]
        best_scores[span_offsets], backpointers[span_offsets] = 0, entry_pieces
        active_spans = np.arange(len(starts))
        for step in range(span_lengths.max(initial=0)):
            active_spans = active_spans[span_lengths[active_spans] > step]
            candidates = lattice.take(starts[active_spans] + step, axis=0).ravel()
            edges = np.flatnonzero(candidates >= 0)
            span_indices = edges // self.longest
            pieces = candidates[edges]
            src = (span_offsets[active_spans] + step)[span_indices]
            scores = best_scores[src] + self._weights(backpointers[src], pieces)
            dst = src + edges - span_indices * self.longest + 1
            improved = np.flatnonzero(scores > best_scores[dst])
            best_scores[dst[improved]], backpointers[dst[improved]] = (
                scores[improved],
                pieces[improved],
            )
        return _ViterbiPaths(best_scores, backpointers, span_offsets)

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merges:
            return np.where(self._merges.stay_apart(prev_pieces, pieces), 0.0, -np.inf)
        return self._scores[pieces]


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the exit state of each span on a best path through all spans.

    The up-sweep tree-reduces adjacent matrices with the max-plus product. The down-sweep derives
    each product's midpoint state from its entry and exit states, so ties are broken consistently.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = [
            (a[:, :, None] + b).max(axis=1) for a, b in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        refined_states = states[:1]
        for index, (entry_state, exit_state) in enumerate(pairwise(states)):
            if 2 * index + 1 < len(level):
                midpoint_scores = (
                    level[2 * index][entry_state] + level[2 * index + 1][:, exit_state]
                )
                refined_states.append(int(midpoint_scores.argmax()))
            refined_states.append(exit_state)
        states = refined_states
    return states[1:]


def _find_cut_points(lattice: np.ndarray) -> np.ndarray:
    """Return the positions that no piece spans, including both ends. Every path visits them."""
    positions = np.arange(len(lattice) + 1)
    max_lengths = lattice.shape[1] - (lattice[:, ::-1] >= 0).argmax(axis=1)
    return np.flatnonzero(
        np.maximum.accumulate(np.append(0, positions[:-1] + max_lengths)) == positions
    )
