"""Determine which pairs of BPE pieces can be adjacent in an encoding."""

from itertools import pairwise

import numpy as np
import pandas as pd

from quarterbook.llm.arrays import splitmix64

_CACHE_SLOTS = 1 << 19


class BpeMergeRules:
    """Checks whether two adjacent pieces remain separate tokens after BPE merging.

    Merges apply highest score first, and leftmost first on ties. Each piece's merge sequence is
    precomputed. For a pair, both sequences are replayed together to check whether the symbols at
    the boundary ever form the best merge. IDs not in ``pieces``, such as the unknown ID, never
    merge.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], size: int):
        self._size = size
        # Each step is (first symbol, last symbol, score of the next merge).
        steps = [(size, size, -np.inf)]
        self._first_steps = np.zeros(size, np.int64)
        self._attainable = np.ones(size, bool)
        merge_scores = {}
        for text, (piece_id, score) in pieces.items():
            self._first_steps[piece_id] = len(steps)
            for symbols, next_score in _trace_merges(text, pieces):
                boundary_ids = (
                    pieces.get(symbols[index], (size,))[0] for index in (0, -1)
                )
                steps.append((*boundary_ids, next_score))
                self._attainable[piece_id] = len(symbols) == 1
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    merge_scores[
                        self._pair(pieces[text[:split]][0], pieces[text[split:]][0])
                    ] = score
        self._firsts, self._lasts, self._next_scores = map(np.array, zip(*steps))
        self._joins = pd.Index(list(merge_scores), dtype=np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf])
        self._cache = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two IDs."""
        if self._cache is None:
            self._cache = np.full(_CACHE_SLOTS, -1)
        pair_keys = self._pair(left.astype(np.int64), right)
        slots = splitmix64(pair_keys) & (_CACHE_SLOTS - 1)
        # A cache entry is 2 * pair key, with the low bit set if the pieces remain separate.
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[misses] = 2 * pair_keys[misses] + self._replay(
            left[misses], right[misses]
        )
        self._cache[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_separate = self._attainable[left] & self._attainable[right]
        pending_pairs, left, right = (
            np.arange(len(left)),
            *self._first_steps[[left, right]],
        )
        while len(pending_pairs):
            merge_indices = self._joins.get_indexer(
                self._pair(self._lasts[left], self._firsts[right])
            )
            boundary_scores = self._join_scores[merge_indices]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_separate[pending_pairs[is_merged]] = False
            is_pending = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending_pairs = pending_pairs[is_pending]
            left = left[is_pending]
            right = right[is_pending]
        return is_separate

    def _pair(self, left, right):
        return left * (self._size + 1) + right


def _trace_merges(text: str, pieces: dict[str, tuple[int, float]]):
    """Yield (symbols, merge score) before each BPE merge, then the final symbols with -inf."""
    symbols = list(text)
    while True:
        scores = [
            pieces[a + b][1] if a + b in pieces else -np.inf
            for a, b in pairwise(symbols)
        ]
        best_score = max(scores, default=-np.inf)
        yield symbols, best_score
        if best_score == -np.inf:
            return
        index = scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
