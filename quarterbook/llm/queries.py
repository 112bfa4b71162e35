"""Queries that apply the corpus operators to full tables. Each takes ``(spark, data_dir)``."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import (
    jaccard_join,
    lm_scoring,
    mixing,
    sentence_pieces,
    surrogates,
    token_files,
    top_k_search,
    toxicity,
)
from quarterbook.llm.corpus import held_out, read_corpus_table
from quarterbook.llm.toxicity_network import ToxicityNetwork
from quarterbook.sources.workspace import unique_shared_path

TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.quarterbook.surrogates.secret"
# Fallback when that config is unset. This key is public, so use it only for demos and testing.
DEMO_SURROGATE_KEY = "quarterbook-trial-key"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_with_holdout(docs: DataFrame, data_dir: str) -> ToxicityNetwork:
    """Train the toxicity network on the labels in ``data_dir``, excluding a 20% holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~held_out(TOXICITY_FOLDS)))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the pseudonymization key from the session config, falling back to the demo key."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_SURROGATE_KEY).encode()


def encode_and_verify(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, 32k SentencePiece token IDs and count, and a round-trip flag."""
    model = sentence_pieces.PieceModel(get_tokenizer_path("piece_bpe_32k.model"))
    return sentence_pieces.encode_documents(docs, model, keep).select(
        *keep, F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def build_standard_mix(docs: DataFrame) -> mixing.CorpusMix:
    """Sample 150% of the word count with round-robin source weights 3, 1, 2 and at most 2 epochs."""
    weights = mixing.assign_round_robin_weights(docs, (3, 1, 2))
    return mixing.mix_sources(docs, weights, share=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = toxicity.toxicity_score(train_toxicity_with_holdout(docs, data_dir))
    scored = docs.select(
        "doc_id", held_out(TOXICITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and degree at Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.cluster_by_jaccard(docs, n=3, threshold=0.9)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with their positions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = surrogates.pseudonymize(docs, get_surrogate_key(spark))
    return pseudonymized.withColumn("n_entities", F.size("entities"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by inner product, quantizing at scale 256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k_search.quantize(F.col("embedding"), 256).alias("embedding")
    )
    return top_k_search.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).report()


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    return encode_and_verify(
        read_corpus_table(spark, data_dir, "documents"), keep=("doc_id",)
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files and read back each one's location and checksum."""
    output_dir = unique_shared_path(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        token_files.TokenFileLayout(end_id=1),
        by_word=True,
    )
    return token_files.read_token_documents(spark, output_dir, with_ids=False)
