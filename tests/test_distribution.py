"""Tests for the skew-resistant operators: joins, ranking, connected components and similarity."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import salted_many_to_many_join, salted_join
from quarterbook.operators.ranking import rank_all, top_k
from quarterbook.operators.similarity import normalize_name, find_similar_names
from tests.building import evaluate_expression, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END")
    return spark.range(0, 3000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    dimension_rows = [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)]
    dimension_df = make_df(spark, "key string, value int", dimension_rows)
    joined_df = salted_join(skewed, dimension_df, ["key"], how, rows_per_slice=100)
    assert_same_rows(joined_df, skewed.join(dimension_df, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, without_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    dimension_df = make_df(spark, "key string, value int", [("hot", 1)])
    joined_df = salted_join(skewed, dimension_df, ["key"], rows_per_slice=40)
    partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000 / 3


def test_salted_join_rejects_join_types_that_duplicate_dimension_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_salted_join_spreads_hot_key_from_single_input_partition(
    spark, without_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(0, 3000, numPartitions=1).withColumn(
        "key", F.expr("string(id < 0)")
    )
    joined_df = salted_join(
        fact_df, make_df(spark, "key string", [("false",)]), ["key"], "inner", 100
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_many_to_many_join_spreads_key_with_high_fan_out(
    spark, without_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    left_df = spark.range(300).withColumn("key", F.expr("greatest(id, 199)"))
    joined_df = salted_many_to_many_join(
        left_df, left_df.toDF("other", "key"), ["key"], pairs_per_slice=1000
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200 * 200 + 100
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("k", [3, 50])
def test_top_k_ranks_rows_even_when_k_exceeds_row_count(spark, configure, k):
    configure("spark.sql.adaptive.enabled", "false")
    expected = list(enumerate(range(19, -1, -1), start=1))[:k]
    assert_same_rows(top_k(spark.range(20), k, [F.desc("id")]), expected)


def test_ranks_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).withColumn(
        "score", F.expr("if(id % 3 = 0, 0, id * 7919 % 101)")
    )
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    ranked_df = rank_all(df, [F.desc("score"), "id"])
    assert_same_rows(
        ranked_df, [(rank, *row) for rank, row in enumerate(expected, start=1)]
    )


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(200, 400))]
    edges += [(501, 502), (502, 500), (500, 501), (500, 501), (600, 600)]
    expected = [(node, 0) for node in range(1, 150)]
    expected += [(node, 200) for node in (*range(201, 400), 999)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    assert_same_rows(components_df, expected + [(501, 500), (502, 500)])


def test_normalize_name_ignores_accents_case_and_punctuation(spark):
    spellings = [" Saúde & Cia. ", "SAU\N{COMBINING ACUTE ACCENT}DE-CIA", "saude\tcia"]
    assert evaluate_expression(spark, normalize_name, spellings) == ["SAUDE CIA"] * 3


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_find_similar_names_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    names = {"AAA", "AAAA", "AAAB", "AB", "ABAB", "BABA", "ABCDEF", "ABCDEFG"}
    for length in [*range(3, 45), *range(75, 135, 3)]:
        name = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=length))
        for _ in range(6):
            names.add(name)
            edit_index = rng.choice([rng.randrange(len(name)), len(name)])
            name = name[:edit_index] + rng.choice(["X", "YZ"]) + name[edit_index + 1 :]

    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if name[2:]
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    names_df = make_df(
        spark, "name string", [(name,) for name in [*names, *names, None]]
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert expected
    assert_same_rows(find_similar_names(names_df, "name", threshold), expected)
