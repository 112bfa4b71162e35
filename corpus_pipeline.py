"""Turn raw documents into training token IDs: filter, deduplicate, pseudonymize, mix, encode.

Each stage reads the full output of the previous stage. All but the last return the columns of
``documents`` and drop any others. See each operator's module for how it handles edge cases.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import jaccard_join, queries, surrogates, toxicity
from quarterbook.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from quarterbook.session import build_session
from quarterbook.sources.filesystem import HadoopFolder
from quarterbook.sources.store import StoredTable
from quarterbook.sources.workspace import cleanup_scratch_dir, unique_shared_path

INPUT_RECORD = "_input.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents flagged by the toxicity classifier."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return toxicity.drop_toxic(docs, queries.train_toxicity_with_holdout(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (0.8 Jaccard on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), n=5, threshold=0.8
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the affected documents."""
    pseudonymized = surrogates.pseudonymize(
        docs.select(*DOCUMENT_COLUMNS), queries.get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears 0 to 2 times and keeps its ID."""
    return queries.build_standard_mix(docs.select(*DOCUMENT_COLUMNS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece IDs and flag whether they decode to the original text."""
    return queries.encode_and_verify(docs, keep=("doc_id", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output under ``folder``.

    ``folder`` defaults to a new directory in shared storage. Pass the directory of an interrupted
    run to resume it. Completed stages are skipped, so the input must not have changed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = folder or unique_shared_path(spark, "corpus")
    _validate_output_dir(
        HadoopFolder(spark, folder), HadoopFolder(spark, sf_dir).qualified_path()
    )
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not StoredTable.is_published(spark, path):
            stage_df = stage(spark, docs, sf_dir)
            StoredTable(spark, path, stage_df.schema).replace(stage_df)
        docs = StoredTable.open(spark, path).read()
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, or resume an interrupted run."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with the tables documents and labels"
    )
    parser.add_argument("out", help="the folder for the result of every stage")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        encoded = run(spark, args.tables, args.out)
    finally:
        cleanup_scratch_dir(spark)
    totals = F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    encoded.groupBy("source").agg(*totals).orderBy(F.desc("tokens")).show()


def _validate_output_dir(folder: HadoopFolder, tables: str) -> None:
    """Record and check the input path, so a run never resumes from another input's checkpoints."""
    if not folder.holds(INPUT_RECORD):
        folder.publish_json(INPUT_RECORD, tables)
    if (recorded_input := folder.read_json(INPUT_RECORD)) != tables:
        raise FileExistsError(
            f"{folder.path} holds a run over {recorded_input}, not over {tables}"
        )


if __name__ == "__main__":
    main()
