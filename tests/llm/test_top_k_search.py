"""Tests for the tiled top-k search, checked against a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.top_k_search import exact_top_k, quantize
from tests.building import evaluate_expression, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns

MAX_INT64 = 2**63 - 1


def brute_force_top_k(queries, corpus, k, skip_own_id):
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: max(
                -MAX_INT64, min(MAX_INT64, sum(a * b for a, b in zip(query, vector)))
            )
            for vec_id, vector in corpus.items()
            if vec_id != query_id or not skip_own_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("k", "skip_own_id", "block_rows"),
    [(5, True, 8192), (5, True, 9), (200, False, 40)],
)
def test_exact_top_k_matches_brute_force(spark, k, skip_own_id, block_rows):
    rng = random.Random(1)
    valid_vectors = {
        vec_id: rng.choices(range(-2, 3), k=4) for vec_id in range(-20, 80)
    }
    valid_vectors |= {80: [], 85: [1], 90: [1] * 9}
    valid_vectors |= {95: [2**31 + 1, 3], 96: [2**31 - 1, 1], 100: [2**62] * 4}
    edge_case_rows = [(None, [1]), (105, None), (110, [1, None]), (5, valid_vectors[5])]
    df = make_df(
        spark,
        "vec_id bigint, embedding array<bigint>",
        [*valid_vectors.items(), *edge_case_rows],
    )
    df = with_clashing_columns(df)
    result_df = exact_top_k(
        df.filter("vec_id % 5 = 0"), df, k, skip_own_id, block_rows, fan_in=3
    )
    queries = {
        vec_id: vector for vec_id, vector in valid_vectors.items() if vec_id % 5 == 0
    }
    assert_same_rows(
        result_df, brute_force_top_k(queries, valid_vectors, k, skip_own_id)
    )


def test_handles_float_vectors_and_queries_without_neighbors(spark):
    vectors = [(1, [0.5, 1.0]), (2, [1.0, 0.25]), (3, [float("nan"), 1.0])]
    df = make_df(spark, "vec_id bigint, embedding array<float>", vectors)
    assert_same_rows(exact_top_k(df, df, 3), [(1, 1, 2, 0.75), (2, 1, 1, 0.75)])
    single_row_df = df.filter("vec_id = 1")
    empty_df = df.filter(F.lit(False))
    for queries_df, corpus_df in (
        (single_row_df, single_row_df),
        (df, empty_df),
        (empty_df, df),
    ):
        assert exact_top_k(queries_df, corpus_df, 3).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.999, -0.001], [float("-inf")], [float("nan")], [None], None]
    actual = evaluate_expression(
        spark, lambda vector: quantize(vector, 256), vectors, "array<float>"
    )
    assert actual == [[255, -1], None, None, None, None]
