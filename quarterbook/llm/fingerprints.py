"""Document fingerprints as Merkle trees: sections of paragraphs, whose leaves are sentences.

The leaves hold every character of a text, so two roots are equal exactly if the texts are. A
section ends at a blank line, or after a paragraph whose own hash says so. Borders thus follow the
content, and an inserted paragraph changes only the branch above it. Two trees are compared from
the root down, opening only the branches that have no equal on the other side.

Odd input: a null text is the empty text. Every row is handled alone and without a shuffle, so ids
may be null or repeat, and an empty table gives an empty result. A text of any length is hashed
whole. Columns other than ``doc_id`` and the named ones are ignored.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterbook.llm.corpus import text_or_empty

PARAGRAPHS_PER_SECTION = 4

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+[\r\n]*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
# Hashed in front of a node's content, so that nodes of different levels never coincide.
_SENTENCE_TAG = b"\0"
_PARAGRAPH_TAG = b"\1"
_SECTION_TAG = b"\2"
_ROOT_TAG = b"\3"

_SPAN_SCHEMA = "start: bigint, length: bigint"


class MerkleNode(NamedTuple):
    """A stretch of a text, in code points from 0, and the hash of all that it holds."""

    digest: bytes
    start: int
    length: int
    children: list


def build_merkle_trees(docs: DataFrame) -> DataFrame:
    """``doc_id``, the root as ``fingerprint``, and its ``sections`` with their ``paragraphs``."""

    def describe(text: str) -> tuple:
        root = build_tree(text)
        sections = [
            (*_node_to_tuple(node), list(map(_node_to_tuple, node.children)))
            for node in root.children
        ]
        return root.digest.hex(), sections

    node = f"hash: string, {_SPAN_SCHEMA}"
    sections = f"array<struct<{node}, paragraphs: array<struct<{node}>>>>"
    tree = _apply_row_udf(describe, f"fingerprint string, sections {sections}", "text")
    return docs.select("doc_id", tree.alias("tree")).select("doc_id", "tree.*")


def compare_fingerprints(text: str, *others: str) -> Column:
    """The ``fingerprint`` of column ``text``, and in ``others`` those of the other columns.

    Each of the others comes with its ``likeness`` to the text.
    """

    def compare(own: str, *versions: str) -> tuple:
        root = build_tree(own)
        trees = map(build_tree, versions)
        return root.digest.hex(), [
            (tree.digest.hex(), likeness(root, tree)) for tree in trees
        ]

    result = "fingerprint string, others array<struct<fingerprint: string, likeness: double>>"
    return _apply_row_udf(compare, result, text, *others)


def locate_edits(versions: DataFrame, old: str, new: str) -> DataFrame:
    """``(doc_id, change, start, length)`` for every stretch in which two text columns differ.

    A ``removed`` stretch lies in the old text; an ``added`` or ``moved`` one in the new text.
    """

    def locate(old_text: str, new_text: str) -> list[tuple]:
        changes = diff_trees(build_tree(old_text), build_tree(new_text))
        return [
            (change, *span)
            for change, nodes in changes.items()
            for span in _merge_adjacent_spans(nodes)
        ]

    edits = _apply_row_udf(
        locate, f"array<struct<change: string, {_SPAN_SCHEMA}>>", old, new
    )
    return versions.select("doc_id", edits.alias("edits")).select(
        "doc_id", F.inline("edits")
    )


def build_tree(text: str) -> MerkleNode:
    """The Merkle tree of one text."""
    sections, paragraphs, start = [], [], 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        leaves = []
        for sentence in _SENTENCE_PATTERN.findall(paragraph):
            digest = hashlib.sha256(_SENTENCE_TAG + sentence.encode()).digest()
            leaves.append(MerkleNode(digest, start, len(sentence), []))
            start += len(sentence)
        paragraphs.append(_build_parent_node(_PARAGRAPH_TAG, leaves))
        by_content = paragraphs[-1].digest[0] % PARAGRAPHS_PER_SECTION == 0
        if by_content or paragraph.count("\n") > 1 or start == len(text):
            sections.append(_build_parent_node(_SECTION_TAG, paragraphs))
            paragraphs = []
    return _build_parent_node(_ROOT_TAG, sections)


def diff_trees(old: MerkleNode, new: MerkleNode) -> dict[str, list[MerkleNode]]:
    """The leaves that were ``removed`` and ``added``, and the branches that were ``moved``."""
    removed, added, moved = [old], [new], []
    while True:
        common = Counter(node.digest for node in removed) & Counter(
            node.digest for node in added
        )
        (was, removed), (now, added) = _split_matched_nodes(
            removed, common
        ), _split_matched_nodes(added, common)
        moved += [
            after for before, after in zip(was, now) if before.digest != after.digest
        ]
        below = [
            [child for node in side for child in node.children]
            for side in (removed, added)
        ]
        if not any(below):
            return {"removed": removed, "added": added, "moved": moved}
        removed, added = below


def likeness(one: MerkleNode, other: MerkleNode) -> float:
    """The share of both texts' characters that lie in equal branches, wherever those stand."""
    changes = diff_trees(one, other)
    changed = sum(node.length for node in changes["removed"] + changes["added"])
    return 1 - changed / max(1, one.length + other.length)


def _build_parent_node(tag: bytes, children: list[MerkleNode]) -> MerkleNode:
    digest = hashlib.sha256(
        tag + b"".join([child.digest for child in children])
    ).digest()
    if not children:
        return MerkleNode(digest, 0, 0, [])
    first, last = children[0], children[-1]
    return MerkleNode(
        digest, first.start, last.start + last.length - first.start, children
    )


def _split_matched_nodes(
    nodes: list[MerkleNode], common: Counter
) -> tuple[list[MerkleNode], list[MerkleNode]]:
    """The nodes that have a partner among ``common``, and those that are left over."""
    partners, matched, rest = dict(common), [], []
    for node in nodes:
        if partners.get(node.digest):
            partners[node.digest] -= 1
            matched.append(node)
        else:
            rest.append(node)
    return matched, rest


def _merge_adjacent_spans(nodes: list[MerkleNode]) -> Iterator[tuple[int, int]]:
    """The stretches that the nodes cover, neighbors joined."""
    starts = {node.start for node in nodes}
    ends = {node.start + node.length for node in nodes}
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        yield start, end - start


def _node_to_tuple(node: MerkleNode) -> tuple[str, int, int]:
    return node.digest.hex(), node.start, node.length


def _apply_row_udf(function, result: str, *texts: str) -> Column:
    """Apply a function of texts, holding only one row's strings at a time."""
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([function(*row) for row in rows], arrow_kind)

    return apply(*map(text_or_empty, texts))
