"""Input features for the toxicity network: words and their character n-grams."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    slice_texts_by_bytes,
)
from quarterbook.llm.words import TokenizedTexts, concat_words, index_words, split_words

# Measured in UTF-8 bytes of the word padded with a space at each end. At most 8 fit in a uint64.
NGRAM_SIZES = (3, 6)
# A marker is a feature with this many times the baseline odds of occurring in a toxic text.
MARKER_ODDS = 50.0
# Prior probability that a feature is a marker.
MARKER_PRIOR = 1e-3

_NGRAM_BATCH_BYTES = 256 * 1024
_MAX_COUNTED_WORDS = 100_000


class Inputs(NamedTuple):
    """Embedding indices for a batch of words and their in-vocabulary n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Inputs":
        """Return the inputs of the words at ``indices``."""
        counts = self.gram_offsets[indices + 1] - self.gram_offsets[indices]
        ngram_rows = self.gram_rows[concat_ranges(self.gram_offsets[indices], counts)]
        return Inputs(self.word_rows[indices], ngram_rows, lengths_to_offsets(counts))


@dataclass(frozen=True)
class Vocabulary:
    """The words and n-grams that have embeddings, each with its probability of being a marker.

    Out-of-vocabulary words share one extra final row and are distinguished by their n-grams.
    """

    words: pa.Array
    word_marks: np.ndarray
    grams: pa.Array
    gram_marks: np.ndarray

    @classmethod
    def choose(
        cls, examples: TokenizedTexts, labels: np.ndarray, size: int
    ) -> "Vocabulary":
        """Select up to ``size`` words and ``size`` n-grams: likely markers, then by frequency."""
        doc_freq, toxic_freq = _count_document_frequencies(examples, labels)
        ngram_stats = pa.table(
            {
                "gram": np.empty(0, np.uint64),
                "total": doc_freq[:0],
                "toxic": toxic_freq[:0],
            }
        )
        for chunk in slice_texts_by_bytes(examples.distinct, _NGRAM_BATCH_BYTES):
            ngrams, offsets = _extract_char_ngrams(examples.distinct[chunk])
            word_indices = chunk.start + offsets_to_parent_indices(offsets)
            chunk_stats = pa.table(
                [ngrams, doc_freq[word_indices], toxic_freq[word_indices]],
                schema=ngram_stats.schema,
            )
            grouped = pa.concat_tables([ngram_stats, chunk_stats]).group_by(
                "gram", use_threads=False
            )
            summed = grouped.aggregate([("total", "sum"), ("toxic", "sum")])
            ngram_stats = summed.rename_columns(ngram_stats.column_names)
        ngram_counts = ngram_stats["total"].to_numpy(), ngram_stats["toxic"].to_numpy()
        return cls(
            *_select_features(examples.distinct, doc_freq, toxic_freq, size),
            *_select_features(
                ngram_stats["gram"].combine_chunks(), *ngram_counts, size
            ),
        )

    def inputs(self, words: pa.Array) -> Inputs:
        """Look up the embedding indices of distinct words and their n-grams."""
        ngram_rows = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in slice_texts_by_bytes(words, _NGRAM_BATCH_BYTES):
            ngrams, offsets = _extract_char_ngrams(words[chunk])
            indices = pc.index_in(ngrams, self.grams).fill_null(-1).to_numpy()
            ngram_rows.append(indices[indices >= 0])
            counts.append(np.diff(lengths_to_offsets(indices >= 0)[offsets]))
        word_rows = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        return Inputs(
            word_rows,
            np.concatenate(ngram_rows),
            lengths_to_offsets(np.concatenate(counts)),
        )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and digits."""
    parts = [_tokenize_slice(texts[chunk]) for chunk in slice_texts_by_bytes(texts)]
    return (
        parts[0] if len(parts) == 1 else concat_words(parts or [_tokenize_slice(texts)])
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _tokenize_slice(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    tokens = index_words(
        pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    )
    codes, offsets = from_list_array(
        to_list_array(tokens.codes, tokens.offsets).take(words.codes)
    )
    return TokenizedTexts(tokens.distinct, codes, offsets[words.offsets])


def _count_document_frequencies(
    examples: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency over all texts and over the toxic texts."""
    vocab_size = len(examples.distinct)
    lengths = np.diff(examples.offsets)
    doc_freq = np.zeros(vocab_size, np.int64)
    toxic_freq = np.zeros(vocab_size, np.int64)
    for chunk in slice_by_size(lengths, _MAX_COUNTED_WORDS):
        codes = examples.codes[
            examples.offsets[chunk.start] : examples.offsets[chunk.stop]
        ]
        doc_word_keys = (
            offsets_to_parent_indices(lengths_to_offsets(lengths[chunk])) * vocab_size
            + codes
        )
        doc_indices, word_codes = np.divmod(
            pc.unique(doc_word_keys).to_numpy(), vocab_size
        )
        doc_freq += np.bincount(word_codes, minlength=vocab_size)
        toxic_freq += np.bincount(
            word_codes[labels[chunk][doc_indices] == 1], minlength=vocab_size
        )
    return doc_freq, toxic_freq


def _extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of each word packed into integers, with per-word offsets."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    byte_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    buffer = padded.buffers()[2].to_pybytes() + bytes(8)
    windows = np.ndarray((byte_offsets[-1], 1), "<u8", buffer, strides=(1, 0))
    ngrams = windows & np.array([256**size - 1 for size in NGRAM_SIZES], np.uint64)
    remaining_bytes = np.repeat(byte_offsets[1:], np.diff(byte_offsets)) - np.arange(
        byte_offsets[-1]
    )
    in_bounds = remaining_bytes[:, None] >= NGRAM_SIZES
    return (
        ngrams[in_bounds],
        lengths_to_offsets(in_bounds.ravel())[byte_offsets * len(NGRAM_SIZES)],
    )


def _select_features(
    features: pa.Array, doc_freq: np.ndarray, toxic_freq: np.ndarray, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    log_likelihood_ratio = toxic_freq * np.log(MARKER_ODDS) - doc_freq * np.log1p(
        base_rate * (MARKER_ODDS - 1)
    )
    marker_probs = sigmoid(log_likelihood_ratio + np.log(MARKER_PRIOR))
    selected = np.lexsort((-doc_freq, marker_probs < 0.1))[:max_features]
    return features.take(selected), marker_probs[selected]
