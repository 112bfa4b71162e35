"""Tests for Merkle tree fingerprints: root digest equality and locating edits by subtree."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import fingerprints
from quarterbook.llm.fingerprints import build_tree, likeness
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

TEXTS = st.text("ab .!\r\n😀", max_size=12)


def get_leaves(node):
    return [leaf for child in node.children for leaf in get_leaves(child)] or [node]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(TEXTS, TEXTS)
def test_root_digests_match_iff_texts_are_equal(text, other_text):
    tree = build_tree(text)
    other_tree = build_tree(other_text)
    assert (
        "".join(
            text[leaf.start : leaf.start + leaf.length] for leaf in get_leaves(tree)
        )
        == text
    )
    assert (tree.digest == other_tree.digest) == (text == other_text)
    assert 0 <= likeness(tree, other_tree) == likeness(other_tree, tree) <= 1
    assert likeness(tree, tree) == 1


def test_inserting_paragraph_changes_at_most_two_sections():
    rng = random.Random(1)
    lines = [generate_text(rng, 20) for _ in range(3000)]
    old = build_tree("\n".join(lines))
    new = build_tree("\n".join([*lines[:9], "new", *lines[9:]]))
    assert (
        len(
            {node.digest for node in new.children}
            - {node.digest for node in old.children}
        )
        <= 2
    )


def test_locates_edits_and_scores_similarity(spark):
    versions = [
        (1, "One. Twö. Three.\nFour.", "One. 2! Three.\nFour."),
        (2, "Same.", "Same."),
        (3, None, "New. Text"),
        (4, "First.\n\nSecond.\n\n", "Second.\n\nFirst.\n\n"),
    ]
    df = make_df(spark, "doc_id bigint, old string, new string", versions)
    expected = [
        (1, "removed", 5, 5),
        (1, "added", 5, 3),
        (3, "added", 0, 9),
        (4, "moved", 0, 17),
    ]
    assert_same_rows(fingerprints.locate_edits(df, "old", "new"), expected)
    compared_df = df.select("doc_id", fingerprints.compare_fingerprints("old", "new"))
    similarities = [
        comparison.others[0].likeness for _, comparison in sorted(compared_df.collect())
    ]
    assert similarities == pytest.approx([34 / 42, 1, 0, 1])


def test_builds_merkle_tree_for_every_row(spark):
    docs = with_edge_case_rows(documents(spark, EDGE_CASE_TEXTS))
    texts = docs.select("doc_id", "text").fillna("").collect()
    trees = fingerprints.build_merkle_trees(docs).collect()
    assert_same_rows(
        [
            (*tree[:2], sum(p.length for s in tree.sections for p in s.paragraphs))
            for tree in trees
        ],
        [(doc_id, build_tree(text).digest.hex(), len(text)) for doc_id, text in texts],
    )
    assert fingerprints.build_merkle_trees(documents(spark, [])).collect() == []
