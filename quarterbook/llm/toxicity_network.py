"""A bidirectional GRU with attention pooling, with its training, in numpy.

A text is read in overlapping windows. In each, the GRU runs both ways over the words' embeddings,
attention pools its states, and a linear layer gives the window's logit. A soft maximum over all
windows gives the text's logit, so one toxic passage can mark a long text, and the labels of whole
texts are enough to learn which windows matter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import (
    segment_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    scatter_add_rows,
)
from quarterbook.llm.toxicity_inputs import (
    Inputs,
    Vocabulary,
    tokenize_alphanumeric,
    sigmoid,
)
from quarterbook.llm.words import TokenizedTexts

# Windows pass through the network this many at a time, however long their text is.
WINDOWS_PER_BLOCK = 1024
# The sum of a word's n-gram embeddings is scaled to about the size of its word embedding.
NGRAM_SCALE = np.float32(0.1)
# Windows whose logit moves the loss less than this are left out of backpropagation.
NEGLIGIBLE_GRADIENT = 1e-6

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    """The shape of the network and how it is trained."""

    window_words: int = 64
    stride_words: int = 48
    vocabulary_size: int = 4096
    embedding_size: int = 8
    hidden_size: int = 8
    batch_texts: int = 32
    max_steps: int = 400
    max_epochs: int = 8
    learning_rate: float = 0.02
    embedding_rate: float = 0.002
    seed: int = 0


class Windows(NamedTuple):
    """Stretches of a flat array of words. Those of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class ToxicityNetwork:
    """The vocabulary and weights. Their size depends on the settings alone."""

    def __init__(self, vocabulary: Vocabulary, settings: NetworkSettings):
        self.vocabulary = vocabulary
        self.settings = settings
        self.weights = _init_weights(vocabulary, settings)

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: NetworkSettings,
        base_odds: float,
    ) -> "ToxicityNetwork":
        """Fit by Adam, then shift the scores from the examples' odds to the ``base_odds``.

        Unless both labels occur, every text with words scores by the ``base_odds`` alone.
        """
        words = tokenize_alphanumeric(texts)
        network = cls(
            Vocabulary.choose(words, labels, settings.vocabulary_size), settings
        )
        examples = np.flatnonzero(np.diff(words.offsets))
        toxic = labels[examples].sum()
        if 0 < toxic < len(examples):
            log_odds = np.log(toxic / (len(examples) - toxic))
            network.weights["pooling"][2] += log_odds
            network._fit(words, labels, examples)
            network.weights["pooling"][2] -= log_odds
        else:
            network.weights["pooling"][:2] = 0
        network.weights["pooling"][2] += np.log(base_odds)
        return network

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 for a text without words."""
        words = tokenize_alphanumeric(texts)
        vectors = self._embed(self.vocabulary.inputs(words.distinct))
        windows = self.windows(words.offsets)
        features, _ = _logsumexp_pool(
            self._window_logits(vectors, words.codes, windows), windows
        )
        return np.where(
            np.diff(words.offsets), sigmoid(features @ self.weights["pooling"]), 0.0
        )

    def windows(self, offsets: np.ndarray) -> Windows:
        """Windows that cover every word of every text."""
        size = self.settings.window_words
        stride = self.settings.stride_words
        lengths = np.diff(offsets)
        counts = (1 + -(-np.maximum(lengths - size, 0) // stride)) * (lengths > 0)
        starts = np.repeat(offsets[:-1], counts) + stride * concat_ranges(
            0 * counts, counts
        )
        rest = np.repeat(offsets[1:], counts) - starts
        return Windows(starts, np.minimum(rest, size), lengths_to_offsets(counts))

    def loss_and_gradients(
        self, inputs: Inputs, codes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """The mean cross-entropy of some texts and its derivative by every weight."""
        weights = self.weights
        vectors = self._embed(inputs)
        windows = self.windows(offsets)
        features, shares = _logsumexp_pool(
            self._window_logits(vectors, codes, windows), windows
        )
        logits = features @ weights["pooling"]
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_windows = (
            shares
            * weights["pooling"][0]
            * d_logits[offsets_to_parent_indices(windows.offsets)]
        )
        d_windows = d_windows.astype(vectors.dtype)

        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        gradients["pooling"] += d_logits @ features
        d_vectors = np.zeros_like(vectors)
        telling = np.flatnonzero(np.abs(d_windows) > NEGLIGIBLE_GRADIENT)
        for block, words, mask in _iter_window_blocks(codes, windows, telling):
            reading = _ForwardPass(weights, vectors[words], mask, keep_trace=True)
            d_vectors += scatter_add_rows(
                words, reading.back(d_windows[block], gradients), len(vectors)
            )
        d_words, d_spelling = np.hsplit(d_vectors, 2)
        d_grams = (
            NGRAM_SCALE * d_spelling[offsets_to_parent_indices(inputs.gram_offsets)]
        )
        gradients["words"] += scatter_add_rows(
            inputs.word_rows, d_words, len(weights["words"])
        )
        gradients["grams"] += scatter_add_rows(
            inputs.gram_rows, d_grams, len(weights["grams"])
        )
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients

    def _fit(
        self, words: TokenizedTexts, labels: np.ndarray, examples: np.ndarray
    ) -> None:
        settings = self.settings
        inputs = self.vocabulary.inputs(words.distinct)
        random = np.random.default_rng(settings.seed)
        batch_texts = min(settings.batch_texts, max(2, len(examples) // 16))
        order = np.concatenate(
            [random.permutation(examples) for _ in range(settings.max_epochs)]
        )
        steps = min(settings.max_steps, len(order) // batch_texts)
        means = dict.fromkeys(self.weights, 0)
        squares = dict.fromkeys(self.weights, 0)
        for step, texts in enumerate(
            np.split(order[: steps * batch_texts], steps), start=1
        ):
            lengths = np.diff(words.offsets)[texts]
            used, codes = np.unique(
                words.codes[concat_ranges(words.offsets[texts], lengths)],
                return_inverse=True,
            )
            _, gradients = self.loss_and_gradients(
                inputs.take(used), codes, lengths_to_offsets(lengths), labels[texts]
            )
            pace = (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in gradients.items():
                means[name] = 0.9 * means[name] + 0.1 * gradient
                squares[name] = 0.99 * squares[name] + 0.01 * gradient**2
                embedding = name in ("words", "grams")
                rate = settings.embedding_rate if embedding else settings.learning_rate
                self.weights[name] -= (
                    pace * rate * means[name] / (np.sqrt(squares[name]) + 1e-6)
                )

    def _embed(self, inputs: Inputs) -> np.ndarray:
        grams = self.weights["grams"].take(inputs.gram_rows, axis=0)
        spelling = NGRAM_SCALE * segment_sums(grams, inputs.gram_offsets)
        return np.hstack(
            [self.weights["words"].take(inputs.word_rows, axis=0), spelling]
        )

    def _window_logits(
        self, vectors: np.ndarray, codes: np.ndarray, windows: Windows
    ) -> np.ndarray:
        logits = np.empty(len(windows.starts))
        for block, words, mask in _iter_window_blocks(
            codes, windows, np.arange(len(logits))
        ):
            logits[block] = _ForwardPass(
                self.weights, vectors.take(words, axis=0), mask
            ).logits
        return logits


class _ForwardPass:
    """One pass over a block of windows, and the way back.

    Inputs are laid out as (time, window, feature), and states as (time, feature, window).
    """

    _DIRECTIONS = (slice(None), slice(None, None, -1))

    def __init__(
        self,
        weights: Weights,
        x: np.ndarray,
        mask: np.ndarray,
        keep_trace: bool = False,
    ):
        self._weights = weights
        self._x = x
        self._mask = mask.astype(x.dtype)
        self._traces = [[], []] if keep_trace else None
        self._states = np.concatenate([self._run(0), self._run(1)[::-1]], axis=1)
        self._keys = np.tanh(weights["keys"] @ self._states)
        relevance = np.where(mask, weights["query"] @ self._keys, -np.inf)
        self._attention = np.exp(relevance - relevance.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._states
        self.logits = (self._attention * self._values).sum(axis=0)

    def back(self, d_logits: np.ndarray, gradients: Weights) -> np.ndarray:
        """Add this block's part to ``gradients`` and return the derivative by its inputs."""
        weights = self._weights
        d_values = self._attention * d_logits
        d_relevance = d_values * (self._values - self.logits)
        d_keys = weights["query"][:, None] * d_relevance[:, None] * (1 - self._keys**2)
        gradients["output"] += np.einsum("tfw,tw->f", self._states, d_values)
        gradients["query"] += np.einsum("tfw,tw->f", self._keys, d_relevance)
        gradients["keys"] += (d_keys @ self._states.swapaxes(1, 2)).sum(axis=0)
        d_states = (
            weights["keys"].T @ d_keys + weights["output"][:, None] * d_values[:, None]
        )
        onward, backward = np.split(d_states, 2, axis=1)
        return (
            self._unroll(0, onward, gradients)
            + self._unroll(1, backward[::-1], gradients)[::-1]
        )

    def _run(self, side: int) -> np.ndarray:
        """The states of one direction. Padding leaves a state as it is."""
        x = self._x[self._DIRECTIONS[side]]
        mask = self._mask[self._DIRECTIONS[side]]
        entry, loop, bias = (
            self._weights[name][side] for name in ("entry", "loop", "bias")
        )
        size = loop.shape[1]
        states = np.zeros((len(x) + 1, size, x.shape[1]), x.dtype)
        for time, state in enumerate(states[:-1]):
            given = entry @ x[time].T + bias
            carried = loop @ state
            gates = sigmoid(given[:-size] + carried[:-size])
            update, reset = gates[:size], gates[size:]
            fresh = np.tanh(given[-size:] + reset * carried[-size:])
            states[time + 1] = state + update * mask[time] * (fresh - state)
            if self._traces:
                self._traces[side].append(
                    (state, update, reset, fresh, carried[-size:])
                )
        return states[1:]

    def _unroll(
        self, side: int, d_states: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        """Backpropagation through time for one direction."""
        x = self._x[self._DIRECTIONS[side]]
        mask = self._mask[self._DIRECTIONS[side]]
        entry = self._weights["entry"][side]
        loop = self._weights["loop"][side]
        d_given = np.empty((len(x), len(loop), x.shape[1]), x.dtype)
        d_state = 0
        for time in reversed(range(len(x))):
            state, update, reset, fresh, carried = self._traces[side][time]
            d_state = d_state + d_states[time]
            d_change = d_state * update * mask[time]
            d_fresh = d_change * (1 - fresh**2)
            d_gates = [
                d_change * (fresh - state) * (1 - update),
                d_fresh * carried * reset * (1 - reset),
            ]
            d_given[time] = np.concatenate([*d_gates, d_fresh])
            d_carried = np.concatenate([*d_gates, d_fresh * reset])
            gradients["loop"][side] += d_carried @ state.T
            d_state = d_state - d_change + loop.T @ d_carried
        gradients["entry"][side] += (d_given @ x).sum(axis=0)
        gradients["bias"][side] += d_given.sum(axis=(0, 2))[:, None]
        return d_given.swapaxes(1, 2) @ entry


def _init_weights(vocabulary: Vocabulary, settings: NetworkSettings) -> Weights:
    """Small random weights. Each embedding starts with its chance of being a marker."""
    random = np.random.default_rng(settings.seed)
    width = settings.embedding_size
    hidden = settings.hidden_size

    def layer(*shape: int) -> np.ndarray:
        return random.normal(0, shape[-1] ** -0.5, shape)

    def embeddings(marks: np.ndarray) -> np.ndarray:
        return random.normal(0, 0.01, (len(marks), width)) + marks[:, None]

    weights = {
        "words": embeddings(np.append(vocabulary.word_marks, 0)),
        "grams": embeddings(vocabulary.gram_marks),
        "entry": layer(2, 3 * hidden, 2 * width),
        "loop": layer(2, 3 * hidden, hidden),
        "bias": np.zeros((2, 3 * hidden, 1)),
        "keys": layer(hidden, 2 * hidden),
        "query": layer(hidden),
        "output": layer(2 * hidden),
        "pooling": np.array([1, -0.5, 0]),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _iter_window_blocks(
    codes: np.ndarray, windows: Windows, chosen: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``chosen`` windows in blocks: their numbers, their words, and which of those are real."""
    for start in range(0, len(chosen), WINDOWS_PER_BLOCK):
        block = chosen[start : start + WINDOWS_PER_BLOCK]
        times = np.arange(windows.lengths[block].max())[:, None]
        words = codes.take(windows.starts[block] + times, mode="clip")
        yield block, words, times < windows.lengths[block]


def _logsumexp_pool(
    logits: np.ndarray, windows: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Per text (log-sum-exp of its logits, log of their number, 1); per window its share."""
    owners = offsets_to_parent_indices(windows.offsets)
    counts = np.diff(windows.offsets)
    pooled = np.zeros(len(counts))
    pooled[counts > 0] = np.logaddexp.reduceat(logits, windows.offsets[:-1][counts > 0])
    features = np.stack(
        [pooled, np.log(np.maximum(counts, 1)), np.ones(len(counts))], axis=1
    )
    return features, np.exp(logits - pooled[owners])
