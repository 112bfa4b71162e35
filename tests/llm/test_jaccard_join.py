"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quarterbook.llm import jaccard_join
from quarterbook.llm.sparse_product import Entries, compute_overlap_counts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
    words_of,
)


def brute_force_jaccard_join(texts, n, threshold):
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in map(words_of, texts)
    ]
    cluster_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(
            str(threshold)
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (i, len(shingle_sets[i]), cluster_ids[i], degrees[i])
        for i in range(len(shingle_sets))
    ]


def make_similar_texts():
    """Generate texts for similarity tests.

    Covers exact duplicates, a large near-duplicate cluster, a transitive chain, a shared passage
    and pairs right at the similarity thresholds.
    """
    rng = random.Random(5)
    base = generate_text(rng, 120).split()
    passage = generate_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        *[generate_text(rng, 40)] * 30,
    ]
    for _ in range(70):
        edited = list(base)
        for i in rng.sample(range(len(base)), rng.randrange(4)):
            edited[i] = rng.choice("xyz")
        texts.append(" ".join(edited))
    unique_words = [f"w{i}" for i in range(300)]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 60, 4)]
    texts += [
        " ".join(unique_words[200 : 200 + size])
        for size in (8, 9, 11, 12, 14, 20, 22, 24)
    ]
    texts += [f"{passage} {generate_text(rng, size)}" for size in range(40)]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        long_text[:-3000],
        *(generate_text(rng, 25, vocabulary=4) for _ in range(25)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "plan"),
    [
        (3, 0.9, {}),
        (5, 0.8, {"tile_rows": 16, "hot_rows": 32}),
        (1, 0.5, {"tile_rows": 64}),
    ],
)
def test_clusters_and_degrees_match_brute_force(
    spark, without_broadcast, n, threshold, plan
):
    texts = make_similar_texts()
    docs = with_edge_case_rows(documents(spark, texts))
    clusters_df = jaccard_join.cluster_by_jaccard(docs, n, threshold, **plan)
    assert_same_rows(clusters_df, brute_force_jaccard_join(texts, n, threshold))


@pytest.mark.parametrize("density", [0.002, 0.3])
def test_overlap_counts_match_dense_matrix_product(density):
    rng = np.random.default_rng(0)
    left = rng.random((90, 2000)) < density
    right = rng.random((70, 2000)) < density
    weights = rng.integers(1, 5, 2000)
    operands = [
        Entries(*np.nonzero(matrix), weights[np.nonzero(matrix)[1]])
        for matrix in (left, right)
    ]
    assert (
        compute_overlap_counts(*operands, (90, 70)) == (left * weights) @ right.T
    ).all()


def test_deduplication_keeps_first_document_per_cluster_and_preserves_columns(spark):
    docs = with_edge_case_rows(documents(spark, ["a b c", None, "A  b c", None, "d e"]))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 3, 4]
