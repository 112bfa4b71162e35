"""A NumPy log-bilinear language model trained with noise-contrastive estimation (NCE).

Based on Mnih and Hinton (2007) and Mnih and Teh (2012). Each context word's embedding is multiplied
by a position-specific matrix, and the results are summed into a predicted vector. The logit of an
output class is the dot product of that vector and the class embedding.
"""

from dataclasses import dataclass

import numpy as np

from quarterbook.llm.arrays import scatter_add_rows

# Small enough that the logits of one batch fit in the CPU cache.
SCORING_BATCH_TOKENS = 256


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters."""

    context_words: int = 4
    embedding_size: int = 16
    # How many of the most frequent words get their own input embedding and their own output class.
    embedded_words: int = 2048
    word_classes: int = 64
    # All other words are assigned to a class by suffix.
    ending_classes: int = 126
    ending_chars: int = 2
    # Number of word counts in the lookup table sent to the tasks. The rest are joined.
    lookup_words: int = 1 << 18
    noise_samples: int = 8
    batch_tokens: int = 8192
    learning_rate: float = 0.1
    epochs: int = 1
    seed: int = 0

    @property
    def classes(self) -> int:
        """Number of output classes: end token, frequent words, frequent suffixes and a fallback."""
        return 1 + self.word_classes + self.ending_classes + 1

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the input embeddings, position matrices and output embeddings with biases."""
        dim = self.embedding_size
        return [
            (self.classes + self.embedded_words, dim),
            (self.context_words * dim, dim),
            (self.classes, dim + 1),
        ]


class LogBilinear:
    """A log-bilinear model with all ``parameters`` in one flat array, for easy model averaging.

    ``prior`` is each class's relative token frequency. It serves as both the noise distribution
    and the model's initial prediction.
    """

    def __init__(self, settings: ModelSettings, prior: np.ndarray, parameters=None):
        self.settings, self.prior = settings, prior
        if parameters is None:
            rng = np.random.default_rng(settings.seed)
            scales = (0.1, settings.embedding_size**-0.5, 0.05)
            parameters = np.concatenate(
                [
                    rng.normal(0, *scale_and_shape).ravel()
                    for scale_and_shape in zip(scales, settings.shapes)
                ]
            )
        self.parameters = parameters.astype(np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target class, using a full softmax."""
        output_emb = self._tables()[2].copy()
        output_emb[:, -1] += np.log(self.prior)
        log_probs = np.empty(len(targets))
        predicted = self._predict(contexts)[1]
        for start in range(0, len(targets), SCORING_BATCH_TOKENS):
            batch = slice(start, start + SCORING_BATCH_TOKENS)
            logits = output_emb @ predicted[batch].T
            logits -= logits.max(axis=0)
            log_probs[batch] = logits[targets[batch], np.arange(logits.shape[1])]
            log_probs[batch] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss, with ``noise`` classes shared by all targets.

        The prior is part of every logit, so it cancels against the noise distribution.
        """
        input_emb, position_weights, output_emb = self._tables()
        context_emb, predicted = self._predict(contexts)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb[noise]
        num_noise = np.float32(len(noise))
        d_target_logits = -1 / (
            1
            + np.exp(np.einsum("td,td->t", predicted, target_emb))[:, None] / num_noise
        )
        d_noise_logits = 1 / (1 + num_noise * np.exp(predicted @ -noise_emb.T))

        d_predicted = (d_target_logits * target_emb + d_noise_logits @ noise_emb)[
            :, :-1
        ]
        d_context_emb = (d_predicted @ position_weights.T).reshape(*contexts.shape, -1)
        d_output_emb = scatter_add_rows(
            targets, d_target_logits * predicted, len(output_emb)
        )
        np.add.at(d_output_emb, noise, d_noise_logits.T @ predicted)
        grads = (
            scatter_add_rows(contexts, d_context_emb, len(input_emb)),
            context_emb.T @ d_predicted,
            d_output_emb,
        )
        return np.concatenate(grads, axis=None, dtype=np.float32) / len(targets)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predicted vectors with a 1 for the bias."""
        input_emb, position_weights, output_emb = self._tables()
        context_emb = input_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), output_emb.shape[1]), np.float32)
        np.matmul(context_emb, position_weights, out=predicted[:, :-1])
        return context_emb, predicted

    def _tables(self) -> list[np.ndarray]:
        shapes = self.settings.shapes
        parts = np.split(
            self.parameters, np.cumsum([rows * width for rows, width in shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]


class AdagradTrainer:
    """Incrementally trains a copy of a model with Adagrad."""

    def __init__(self, start: LogBilinear, seed: list[int]):
        self.model = LogBilinear(start.settings, start.prior, start.parameters)
        self.tokens = 0
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(start.parameters, 1e-5)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one shuffled pass. Batch size ramps up so a small corpus gets many steps."""
        model, settings = self.model, self.model.settings
        remaining = self._random.permutation(len(targets))
        while len(remaining):
            batch_size = min(settings.batch_tokens, 256 + self.tokens // 128)
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            noise = self._random.choice(
                settings.classes, settings.noise_samples, p=model.prior
            )
            gradient = model.gradient(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            gradient *= len(batch) / batch_size
            self._squares += gradient**2
            model.parameters -= (
                settings.learning_rate * gradient / np.sqrt(self._squares)
            )
            self.tokens += len(batch)
