"""Mix corpus sources according to target weights, using only built-in DataFrame functions.

Each source gets a word budget, which is first filled with as many full epochs as fit. The remainder
is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential random key divided by its quality, and documents are selected in ascending key order
while their cumulative size stays within the budget.

The result is one quota per source, including the cutoff key for the sample. Keys are hashes of the
id, so the mix is deterministic and can be applied without shuffling the texts.

Edge cases: a null source is treated like any other source. A null text has size 0. Documents with
null, NaN or non-positive quality are sampled last within their source. Rows with a null id are
dropped, duplicate ids count once, and ties between keys are broken by id. Empty input gives an
empty mix. Other columns are never inspected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.corpus import WORD_PATTERN, deduplicate_by_id
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ranking import rank_all
from quarterbook.partitioning import get_shuffle_partitions
from quarterbook.sources.workspace import materialize


@dataclass(frozen=True)
class CorpusMix:
    """A sampling plan: the documents with their sampling keys, and the quota for each source."""

    _rows: DataFrame
    _sizes: DataFrame
    _quotas: DataFrame

    def report(self) -> DataFrame:
        """Return each document's size, source size and target, and words and copies selected."""
        selected_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._with_copies(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, once per selected copy."""
        rows = self._with_copies(self._rows)
        return rows.select(F.inline(F.array_repeat("row", F.col("copies"))))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        sampled_copies = F.when(
            F.struct("key", "doc_id") <= F.col("last_taken"), 1
        ).otherwise(0)
        df = lookup_join(df, self._quotas, ["source_key"], "inner")
        return df.withColumn("copies", F.col("epochs") + sampled_copies)


def text_quality() -> Column:
    """Return a quality score from 0.05 to 1 that penalizes symbol-heavy or repetitive text."""
    words = _words()
    num_symbols = F.length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", ""))
    non_symbol_ratio = 1 - F.try_divide(num_symbols, F.length("text"))
    lexical_diversity = F.least(
        F.lit(1.0), 2 * F.try_divide(F.size(F.array_distinct(words)), F.size(words))
    )
    return F.greatest(F.lit(0.05), non_symbol_ratio * lexical_diversity)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> CorpusMix:
    """Plan a mix of ``share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` has ``source`` and ``weight`` columns; sources with a missing or non-positive weight
    are excluded. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed to the others by weight. Documents are never split, so a source misses its target
    by at most half a document. ``quality`` defaults to ``text_quality()``.
    """
    sampling_key = _exponential_sampling_key(
        text_quality() if quality is None else quality, seed
    )
    keyed_docs = deduplicate_by_id(docs).select(
        "doc_id",
        "source",
        _source_key(),
        F.size(_words()).cast("long").alias("size"),
        sampling_key.alias("key"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"), "mix-sizes")
    budgets = _allocate_budgets(
        _join_source_weights(doc_sizes, weights), share, max_epochs
    )
    quotas = budgets.join(
        _find_sampling_cutoffs(doc_sizes, budgets), "source_key", "left"
    )
    return CorpusMix(keyed_docs, doc_sizes, materialize(quotas, "mix-quotas"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = rank_all(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight_index = ((F.col("rank_no") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _exponential_sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    quality = F.nanvl(quality.cast("double"), F.lit(0.0))
    return -F.log(uniform) / F.greatest(quality, F.lit(1e-300))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    weights = weights.filter((weight > 0) & (weight < float("inf")))
    weights = weights.groupBy(_source_key()).agg(F.max(weight).alias("weight"))
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    return materialize(
        sources.join(weights, "source_key", "left").fillna(0), "mix-sources"
    )


def _allocate_budgets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's target, split into full ``epochs`` and the words to sample (``rest``).

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(max_epochs)
    words_per_weight, num_capped = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * weight
        totals = sources.agg(
            F.count_if(is_capped).alias("filled"),
            F.sum(
                size * float(share) - F.when(is_capped, max_words).otherwise(0)
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.filled == num_capped or not totals.weight:
            break
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        num_capped = totals.filled
    target = F.least(max_words, words_per_weight * weight)
    epochs = F.floor(target / F.greatest(size, F.lit(1))).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _find_sampling_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return, per source, the key and id of the last document whose midpoint is within ``rest``.

    Range partitioning spreads a large source over many tasks. A document's prefix sum is the
    running total within its partition plus the source's word count in all earlier partitions.
    """
    num_partitions = get_shuffle_partitions(doc_sizes)
    partitioned = doc_sizes.drop("source").repartitionByRange(
        num_partitions, "source_key", "key", "doc_id"
    )
    # Materialize because Spark resamples the range boundaries on every evaluation.
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "mix-ranges"
    )
    range_keys = ["range", "source_key"]
    source_window = Window.partitionBy("source_key").orderBy("range")
    range_budgets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("size").alias("words"))
        .withColumn("earlier", F.sum("words").over(source_window) - F.col("words"))
        .join(budgets, "source_key")
        .select(*range_keys, (F.col("rest") - F.col("earlier")).alias("room"))
        .filter("room > 0")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*range_keys).orderBy("key", "doc_id")
    )
    return (
        partitioned.join(range_budgets, range_keys)
        .withColumn("middle", running_total - F.col("size") / 2)
        .filter("middle < room")
        .groupBy("source_key")
        .agg(F.max(F.struct("key", "doc_id")).alias("last_taken"))
    )
