"""Score toxicity with a recurrent network trained on a bounded sample of labelled texts.

Only the sample is collected to the driver, and only the fixed-size network is sent to the tasks.
Scoring covers every window of every text and needs no shuffle. The text is the only model input.

Edge cases: a null text, or one without letters or digits, scores 0. Labels other than 0 and 1 are
ignored; conflicting labels for an id resolve to toxic. Without examples of both classes, all texts
get the base rate, which is below 0.5 when there are no labels. Rows are scored independently, so
ids may be null or duplicated. An empty table gives an empty result, and other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.arrays import slice_texts_by_bytes
from quarterbook.llm.corpus import text_or_empty
from quarterbook.llm.toxicity_network import NetworkSettings, ToxicityNetwork
from quarterbook.llm.words import shingle_sets, split_words
from quarterbook.sources.workspace import materialize

TOXICITY_THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 16 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityNetwork:
    """Train the network on ``labels`` (``doc_id``, ``toxic``).

    Uses a deterministic sample of at most ``sample_rows`` whole texts and ``sample_bytes`` bytes,
    with half of each budget per class. Scores are then calibrated to the base rate of all labels.
    """
    labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxic-labels"
    )
    toxic_count, total_count = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    sample = _sample_training_data(docs, labels, sample_rows // 2, sample_bytes // 2)
    network = ToxicityNetwork.train(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        settings,
        base_odds=(toxic_count + 0.5) / (total_count - toxic_count + 1),
    )
    # Arrow's pool would otherwise retain the training memory for the rest of the application.
    del sample
    pa.default_memory_pool().release_unused()
    return network


def toxicity_score(network: ToxicityNetwork, text_col: str = "text") -> Column:
    """Return the probability, from 0 to 1, that the text as a whole is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in slice_texts_by_bytes(texts):
            scores[chunk] = network.score(texts[chunk])
        return pa.array(scores)

    # Mark the UDF nondeterministic so Spark does not rerun it for every reference to the score.
    return score.asNondeterministic()(text_or_empty(text_col))


def drop_toxic(
    docs: DataFrame, network: ToxicityNetwork, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(toxicity_score(network) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` texts and ``max_bytes`` per class, skipping near-duplicates."""
    id_hash = F.xxhash64("doc_id")
    non_toxic, toxic = (
        labels.filter(F.col("toxic") == cls).orderBy(id_hash).limit(max_rows)
        for cls in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    candidates = texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id")
    candidates = candidates.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    candidates = materialize(
        candidates.withColumn("family", _minhash_key("text")), "toxic-sample"
    )

    remaining_bytes = [max_bytes, max_bytes]
    seen_minhashes = set()
    selected_keys = []
    metadata = candidates.select(id_hash, "toxic", "family", F.octet_length("text"))
    for key, label, minhash, num_bytes in sorted(metadata.collect()):
        if (
            num_bytes <= remaining_bytes[label]
            and (label, minhash) not in seen_minhashes
        ):
            remaining_bytes[label] -= num_bytes
            seen_minhashes.add((label, minhash))
            selected_keys.append(key)
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected_keys, pa.int64())})
    )
    sample_df = candidates.join(F.broadcast(keys_df), id_hash == F.col("key"))
    return sample_df.select("key", "toxic", "text").toArrow().sort_by("key")


def _minhash_key(text_col: str) -> Column:
    """Return the MinHash of a text's 5-word shingles, which most of its near-duplicates share.

    Without deduplication, a heavily duplicated toxic text would make all its words look toxic.
    """

    @F.arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        minhashes = np.zeros(len(texts), np.int64)
        for chunk in slice_texts_by_bytes(texts):
            shingles, offsets = shingle_sets(split_words(texts[chunk]), 5)
            has_shingles = np.diff(offsets) > 0
            minhashes[chunk][has_shingles] = shingles[offsets[:-1][has_shingles]]
        return pa.array(minhashes)

    return compute_minhash(text_col)
