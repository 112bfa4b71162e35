"""Batch word tokenization with dictionary encoding, so each distinct word is processed once."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quarterbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text yields no words."""
    return index_words(pc.ascii_split_whitespace(texts.fill_null("")))


def index_words(word_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of words, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    if (empty_code := distinct.index("").as_py()) < 0:
        return TokenizedTexts(distinct, codes, offsets)
    nonempty_codes = codes[codes != empty_code]
    return TokenizedTexts(
        pa.concat_arrays([distinct[:empty_code], distinct[empty_code + 1 :]]),
        nonempty_codes - (nonempty_codes > empty_code),
        offsets - np.searchsorted(np.flatnonzero(codes == empty_code), offsets),
    )


def concat_words(batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate tokenized batches, re-encoding their words with a shared dictionary."""
    merged = pa.concat_arrays([batch.distinct for batch in batches]).dictionary_encode()
    code_map = merged.indices.to_numpy()
    starts = lengths_to_offsets([len(batch.distinct) for batch in batches])
    codes = [code_map[start:][batch.codes] for start, batch in zip(starts, batches)]
    lengths = [np.diff(batch.offsets) for batch in batches]
    return TokenizedTexts(
        merged.dictionary,
        np.concatenate(codes),
        lengths_to_offsets(np.concatenate(lengths)),
    )


def shingle_sets(words: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted 64-bit hashes, with offsets.

    A text shorter than ``n`` words yields a single shingle, and a text with no words yields none.
    """
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross text boundaries.
    starts = lengths_to_offsets(lengths + n - 1)
    padded = np.zeros(starts[-1] + n, np.int64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes.view(np.int64)[words.codes]
    ngram_hashes = padded[: starts[-1]]
    for step in range(1, n):
        ngram_hashes = splitmix64(ngram_hashes) ^ padded[step : starts[-1] + step]

    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    shingles = ngram_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


class CachingWordEncoder:
    """Encodes texts word by word, caching the token IDs of the first words it sees.

    ``encode`` maps an array of words to a list array of token IDs. Once the cache reaches
    ``max_cache_bytes``, uncached words are re-encoded in every batch that contains them.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_cache_bytes: int = 16 << 20,
    ):
        self._encode = encode
        self._memory_bytes = max_cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and each text's offset into them."""
        batch_indices = (
            pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        )
        table_indices = np.full(len(words.distinct), -1)
        table_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = words.distinct.filter(table_indices < 0)
        table_indices[table_indices < 0] = len(self._words) + np.arange(len(uncached))
        id_table = (
            pa.concat_arrays([self._ids, self._encode(uncached)])
            if len(uncached)
            else self._ids
        )
        if self._words.nbytes + uncached.nbytes + id_table.nbytes <= self._memory_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), id_table
        ids, word_offsets = from_list_array(id_table.take(table_indices[words.codes]))
        return ids, word_offsets[words.offsets]
