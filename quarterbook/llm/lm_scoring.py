"""Score documents with a log-bilinear language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token. The output is class-factored:

    P(word | context) = P(class of word | context) * P(word | its class)

The network predicts the first factor, normalised exactly over a fixed number of classes. The second
comes from the smoothed counts of all training words, so the vocabulary is never truncated. Counts
of frequent words are sent to the tasks as a lookup table to avoid skew; the long tail is joined.

Each task trains on all tokens in its partition, and the parameters are averaged after each epoch.

Edge cases: a null or empty text has only the end token. Long texts are not truncated. Each row is
scored and counted once, even if its id is null or duplicated. With no training rows, every token is
out of vocabulary. Empty input gives an empty result, and other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import (
    to_list_array,
    segment_sums,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from quarterbook.llm.corpus import text_or_empty
from quarterbook.llm.log_bilinear import AdagradTrainer, LogBilinear, ModelSettings
from quarterbook.llm.words import TokenizedTexts, split_words
from quarterbook.operators.joins import lookup_join
from quarterbook.sources.workspace import materialize

# Additive smoothing, so that out-of-vocabulary words have a nonzero probability.
SMOOTHING = 0.1
# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
# Longer words are always resolved by the join, which bounds the size of the lookup table.
MAX_LOOKUP_WORD_BYTES = 64
# A task flushes its partial word counts once they exceed this many bytes.
WORD_COUNT_BUFFER_BYTES = 16 << 20


class Tokens(NamedTuple):
    """Per-token contexts, classes and word counts (0 for words not in the lookup table)."""

    contexts: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary sent to tasks: the end token, the most frequent words and common suffixes."""

    words: pa.Array
    counts: np.ndarray
    endings: pa.Array
    settings: ModelSettings

    def read(self, tokenized: TokenizedTexts) -> Tokens:
        """Encode tokenized texts as model inputs, left-padding contexts with end tokens."""
        settings = self.settings
        context_size = self.settings.context_words
        word_indices = (
            pc.index_in(self.words, tokenized.distinct).fill_null(-1).to_numpy()
        )
        ranks = np.full(
            len(tokenized.distinct), np.iinfo(np.int32).max - settings.classes
        )
        ranks[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        suffixes = pc.utf8_slice_codeunits(tokenized.distinct, -settings.ending_chars)
        suffixes = (
            pc.index_in(suffixes, self.endings)
            .fill_null(settings.ending_classes)
            .to_numpy()
        )
        suffix_offset = 1 + settings.word_classes
        classes = np.where(ranks < suffix_offset, ranks, suffix_offset + suffixes)
        embedding_ids = np.where(
            ranks < settings.embedded_words, settings.classes + ranks, classes
        )

        lengths = np.diff(tokenized.offsets)
        window_starts = concat_ranges(
            lengths_to_offsets(lengths + context_size)[:-1], lengths
        )
        padded_ids = np.full(
            len(tokenized.codes) + context_size * len(lengths),
            settings.classes,
            np.int32,
        )
        padded_ids[window_starts + context_size] = embedding_ids[tokenized.codes]
        counts = np.append(self.counts, 0).take(ranks, mode="clip")
        contexts = sliding_window_view(padded_ids, context_size)[window_starts]
        return Tokens(contexts, classes[tokenized.codes], counts[tokenized.codes])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``tail`` holds ``(word, count)`` rows for words missing from the lexicon."""

    lexicon: Lexicon
    network: LogBilinear
    class_masses: np.ndarray
    tail: DataFrame
    tokens: int
    distinct: int


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count words and train the model on every token in the ``text`` column of ``docs``."""
    texts = docs.select(text_or_empty().alias("text"))
    counts = materialize(_count_words(texts), "word-counts")
    num_tokens, vocab_size, num_end_tokens = counts.agg(
        F.zeroifnull(F.sum("count")),
        F.count("*"),
        F.zeroifnull(F.max(F.when(F.col("word") == END, F.col("count")))),
    ).first()
    short_words = counts.filter(
        F.octet_length("word").between(1, MAX_LOOKUP_WORD_BYTES)
    )
    top_words = (
        short_words.orderBy(F.desc("count"), "word")
        .limit(settings.lookup_words)
        .toArrow()
    )
    words = pa.concat_arrays(
        [pa.array([END]), top_words["word"].combine_chunks().cast(pa.string())]
    )
    word_counts = np.append(num_end_tokens, top_words["count"].to_numpy())

    suffix_offset = 1 + settings.word_classes
    suffixes = (
        counts.filter(~F.col("word").isin(words[:suffix_offset].to_pylist()))
        .groupBy(F.right("word", F.lit(settings.ending_chars)).alias("ending"))
        .agg((F.sum("count") + SMOOTHING * F.count("*")).alias("mass"))
        .orderBy(F.desc("mass"), "ending")
        .limit(settings.ending_classes)
        .toArrow()
    )
    class_masses = np.zeros(settings.classes)
    class_masses[: len(words[:suffix_offset])] = word_counts[:suffix_offset]
    class_masses[suffix_offset : suffix_offset + len(suffixes)] = suffixes[
        "mass"
    ].to_numpy()
    num_other_words = vocab_size - np.count_nonzero(word_counts[:suffix_offset])
    class_masses[-1] = max(
        0.0, num_tokens + SMOOTHING * num_other_words - class_masses.sum()
    )
    # Smooth the single-word classes, and reserve mass for one unknown word in every other class.
    class_masses += SMOOTHING

    lexicon = Lexicon(words, word_counts, suffixes["ending"].combine_chunks(), settings)
    network = LogBilinear(settings, class_masses / class_masses.sum())
    for epoch in range(settings.epochs if num_tokens else 0):
        network = _train_epoch(texts, lexicon, network, epoch)
    cutoff_count = int(word_counts[-1]) if len(top_words) else num_tokens
    tail = counts.filter(
        (F.col("count") <= cutoff_count)
        | (F.octet_length("word") > MAX_LOOKUP_WORD_BYTES)
    )
    return LanguageModel(lexicon, network, class_masses, tail, num_tokens, vocab_size)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``docs`` with ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    Both scores are log10 probabilities of the whole text: ``score`` under the full model, and
    ``base_score`` under a smoothed unigram baseline.
    """
    partial_scores = materialize(_score_partitions(docs, model), "partial-scores")
    # Tasks scored words outside the lookup table as unknown. Correct them using the tail counts.
    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    corrections = (
        lookup_join(rare_words, model.tail, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("correction"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("correction")
    log_normalizer = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    score = log_counts + F.col("log_classes")
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.zeroifnull("found")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_normalizer).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    vocab, codes, offsets = split_words(pc.ascii_lower(batch["text"]))
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([END])]),
        np.insert(codes, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for tokenized in map(_tokenize_batch, split_text_batches(batches)):
            buffer.append(
                pa.table(
                    {"word": tokenized.distinct, "count": np.bincount(tokenized.codes)}
                )
            )
            if sum(table.nbytes for table in buffer) > WORD_COUNT_BUFFER_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.mapInArrow(count_partition, "word string, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _train_epoch(
    texts: DataFrame, lexicon: Lexicon, network: LogBilinear, epoch: int
) -> LogBilinear:
    """Train a copy of ``network`` per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = AdagradTrainer(
            network, [network.settings.seed, epoch, TaskContext.get().partitionId()]
        )
        for batch in split_text_batches(batches):
            tokens = lexicon.read(_tokenize_batch(batch))
            trainer.learn(tokens.contexts, tokens.classes)
        if trainer.tokens:
            values = trainer.model.parameters
            weights = np.full(len(values), float(trainer.tokens))
            yield pa.record_batch(
                {"at": np.arange(len(values)), "value": values, "weight": weights}
            )

    weighted_means = (
        texts.mapInArrow(train_partition, "at bigint, value float, weight double")
        .groupBy("at")
        .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean"))
    )
    parameters = weighted_means.toArrow().sort_by("at")["mean"].to_numpy()
    return LogBilinear(network.settings, network.prior, parameters)


def _score_partitions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's map-side partial scores and its words missing from the lookup table."""
    lexicon = model.lexicon
    network = model.network
    log_masses = np.log10(model.class_masses)
    batch_size = network.settings.batch_tokens

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokenized = _tokenize_batch(batch)
            contexts, classes, counts = lexicon.read(tokenized)
            log_probs = [
                network.log_probabilities(
                    contexts[i : i + batch_size], classes[i : i + batch_size]
                )
                for i in range(0, len(classes), batch_size)
            ]
            log_classes = np.concatenate(log_probs) / np.log(10) - log_masses[classes]
            rare_offsets = lengths_to_offsets(counts == 0)[tokenized.offsets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokenized.offsets),
                    "n_rare": np.diff(rare_offsets),
                    "log_counts": segment_sums(
                        np.log10(counts + SMOOTHING), tokenized.offsets
                    ),
                    "log_classes": segment_sums(log_classes, tokenized.offsets),
                    "rare": to_list_array(
                        tokenized.distinct.take(tokenized.codes[counts == 0]),
                        rare_offsets,
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_tokens bigint, n_rare bigint, "
        "log_counts double, log_classes double, rare array<string>"
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(score_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
