"""Tests for source mixing against hand-computed targets and a sort-based reference sample."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterbook.llm import mixing
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 2, "a": 100, "b": 38, "é": 0, None: 60}
    texts = [
        ("w " if i < size else None) for i in range(100) for size in sizes.values()
    ]
    docs = documents(spark, texts, sources=list(sizes))
    weights_df = mixing.assign_round_robin_weights(docs, (3, 1, 2))
    assert dict(weights_df.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}

    report_df = mixing.mix_sources(docs, weights_df, share=1.5, max_epochs=2).report()
    totals_df = report_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    targets = {"Z": 4, "a": 110, "b": 76, "é": 0, None: 110}
    assert_same_rows(
        totals_df, [(name, sizes[name], float(t), t) for name, t in targets.items()]
    )
    assert {row.copies for row in report_df.filter("source = 'a'").collect()} == {1, 2}


def test_samples_in_exponential_key_order_and_favors_high_quality(
    spark, without_broadcast
):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 30) for _ in range(2000)]
    docs = documents(spark, ["w " * size for size in sizes])
    quality = F.when(F.col("doc_id") % 2 == 0, 5.0).when(F.col("doc_id") > 1, 1.0)
    mix = mixing.mix_sources(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), 1.25, quality=quality
    )

    sort_keys = {
        doc_id: (
            -math.log(((id_hash % 2**64 >> 12) + 0.5) / 2**52) / weight
            if weight
            else math.inf
        )
        for doc_id, id_hash, weight in docs.select(
            "doc_id", F.xxhash64("doc_id", F.lit(0)), quality
        ).collect()
    }
    expected, cumulative_size = {}, 0
    for doc_id in sorted(sort_keys, key=sort_keys.get):
        expected[doc_id] = 1 + (cumulative_size + sizes[doc_id] / 2 < sum(sizes) / 4)
        cumulative_size += sizes[doc_id]
    assert dict(mix.report().select("doc_id", "copies").collect()) == expected
    upsampled_by_parity = Counter(
        doc_id % 2 for doc_id, copies in expected.items() if copies == 2
    )
    assert upsampled_by_parity[0] > 3 * upsampled_by_parity[1]


def test_mixed_documents_match_reported_copy_counts(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 30) for _ in range(60)),
    ]
    docs = with_edge_case_rows(
        documents(spark, texts, sources=["a", None, "unweighted"])
    )
    mix = mixing.mix_sources(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), (None, 4.0)]), share=0.03
    )
    copies = dict(mix.report().select("doc_id", "copies").collect())
    rows_by_id = {row.doc_id: row for row in docs.collect()}

    assert set(copies) == set(range(len(texts))) and set(copies.values()) >= {0, 1, 2}
    assert not any(copies[doc_id] for doc_id in range(2, len(texts), 3))
    assert mix.documents().columns == docs.columns
    assert_same_rows(
        mix.documents(), [rows_by_id[doc_id] for doc_id in Counter(copies).elements()]
    )


def test_quality_score_penalizes_symbols_and_repetition(spark):
    docs = documents(spark, ["plain varied words", "ab## cd$$", "buy " * 10, None])
    scores = [
        value
        for _, value in sorted(docs.select("doc_id", mixing.text_quality()).collect())
    ]
    assert scores == pytest.approx([1, 5 / 9, 0.2, 0.05])
