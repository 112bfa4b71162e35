"""Tests for the corpus queries and pipeline on generated and edge-case tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quarterbook.llm import queries, queries_sql
from quarterbook.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from quarterbook.sources.workspace import materialize
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_edge_case_rows,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES_SQL),
    ],
    ids=["near_duplicates", "nearest_vectors", "unigram_scores"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        query(spark, data_dir).select(expected.column_names), expected.to_pylist()
    )


def test_toxicity_classifier_predicts_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.8 * len(toxic_preds) > 0 and sum(
        clean_preds
    ) <= 0.02 * len(clean_preds)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out_df = queries.language_model_scores(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.1
    )


def test_each_pipeline_stage_applies_its_transformation(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    source_df = read_corpus_table(spark, data_dir, "documents")
    generated_texts = [row.text for row in sorted(source_df.collect())]
    # The insults and the email address are synthetic test data.
    injected_texts = [
        "idiot moron scum trash loser",
        "ask jo@mail.example",
        "ASK jo@mail.example",
    ]
    toxic_id, pii_id, duplicate_id = range(
        len(generated_texts), len(generated_texts) + 3
    )
    docs, stage_outputs = (
        with_edge_case_rows(
            documents(spark, generated_texts + injected_texts + EDGE_CASE_TEXTS)
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == list(DOCUMENT_COLUMNS)
        stage_outputs[name] = {row.doc_id: row for row in docs.collect()}

    assert toxic_id not in stage_outputs["toxicity"] and {pii_id, duplicate_id} <= set(
        stage_outputs["toxicity"]
    )
    assert len(stage_outputs["toxicity"]) > 0.8 * len(generated_texts)
    assert (
        pii_id in stage_outputs["near_duplicates"]
        and duplicate_id not in stage_outputs["near_duplicates"]
    )
    assert set(stage_outputs["personal_data"]) == set(stage_outputs["near_duplicates"])
    assert "jo@mail" not in stage_outputs["source_mix"][pii_id].text
    assert docs.count() > len(stage_outputs["personal_data"])
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select(
            "doc_id", "ids", "round_trip"
        ),
        [
            (row.doc_id, reference_tokenizer.encode(row.text or ""), True)
            for row in docs.collect()
        ],
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_root, out, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    started_stages = []

    def select_ids(spark, docs, data_dir):
        started_stages.append("first")
        return docs.select("doc_id")

    def fail_once(spark, docs, data_dir):
        started_stages.append("second")
        return docs.filter(
            f"assert_true(doc_id < 100 OR {len(started_stages) > 2}) IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", select_ids), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, data_dir, out)
    result_df = corpus_pipeline.run(spark, data_dir, out)
    assert started_stages == ["first", "second", "second"]
    assert_same_rows(
        result_df, read_corpus_table(spark, data_dir, "documents").select("doc_id")
    )
    with pytest.raises(FileExistsError, match="holds a run over"):
        corpus_pipeline.run(spark, f"{data_root}/sf0.01", out)


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENT_SCHEMA),
        ("labels", "doc_id bigint, toxic int"),
    ):
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{name}.parquet")
    for query in (corpus_pipeline.run, queries.language_model_scores):
        assert query(spark, str(tmp_path)).collect() == []
