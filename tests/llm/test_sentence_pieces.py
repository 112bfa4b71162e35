"""Tests for the max-plus encoder: parity with ``sentencepiece`` and encode/decode round trips."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quarterbook.llm import sentence_pieces
from quarterbook.llm.piece_lattice import ViterbiSegmenter, find_best_states
from quarterbook.llm.queries import get_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

FRAGMENTS = [" ", "    ", "\n", *"a aaa the ing tion = -- é 😀 𓀀 的 7".split()]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.PieceModel(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def encode_in_chunks(segmenter, text, chunk_size):
    """Encode normalized text chunk by chunk and return its token IDs."""
    chunk_ends = [
        min(start + chunk_size, len(text)) for start in range(0, len(text), chunk_size)
    ]
    matrices, offsets = zip(
        *(segmenter.transfer(text, *span) for span in zip([0, *chunk_ends], chunk_ends))
    )
    boundaries = [
        end + offset[state]
        for end, offset, state in zip(
            chunk_ends, offsets, find_best_states(list(matrices))
        )
    ]
    segments = [text[start:stop] for start, stop in zip([0, *boundaries], boundaries)]
    return segmenter.encode(pa.array(segments)).flatten().to_pylist()


@pytest.mark.parametrize("chunk_chars", [16, 50, 32_768])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, model, library, chunk_chars
):
    long_text = generate_text(random.Random(1), chunk_chars // 2 + 300)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 131,
        "a" * 203,
        "internationalization" * 9,
        "a▁b" * 9,
        long_text,
    ]
    docs = with_edge_case_rows(documents(spark, texts))
    encoded_df = sentence_pieces.encode_documents(
        docs, model, ("doc_id", "row"), chunk_chars
    )
    expected = [
        (doc_id, "extra", library.encode(text), "▁" not in text, text.replace("▁", " "))
        for doc_id, text in docs.select("doc_id", "text").fillna("").collect()
    ]
    assert_same_rows(
        encoded_df.withColumn("text", sentence_pieces.decode_ids(model)), expected
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), min_size=1, max_size=60)
)
def test_encoding_is_independent_of_chunk_boundaries(model, library, fragments):
    text = "x" + "".join(fragments)
    assert encode_in_chunks(
        model.segmenter, library.normalize(text), 16
    ) == library.encode(text)


def test_merges_of_random_adjacent_pieces_match_sentencepiece(model, library):
    rng = random.Random(2)
    texts = [library.decode(rng.choices(range(259, 32_000), k=5)) for _ in range(5000)]
    token_ids = model.tracer()(model.normalizer()(pa.array(texts)))
    assert token_ids.to_pylist() == library.encode(texts, num_threads=1)


def test_unigram_model_finds_highest_scoring_segmentation():
    scores = {
        "a": -3,
        "b": -3,
        "aa": -4,
        "ab": -4,
        "ba": -5,
        "aba": -7,
        "bbb": -6,
        "abab": -8,
    }
    pieces = {
        text: (piece_id, score)
        for piece_id, (text, score) in enumerate(scores.items(), start=1)
    }
    segmenter = ViterbiSegmenter(pieces, merges=False, unknown=0, byte_ids=[])

    @cache
    def compute_best_score(text):
        candidates = (
            scores[p] + compute_best_score(text[len(p) :])
            for p in scores
            if text.startswith(p)
        )
        return max(candidates, default=0)

    rng = random.Random(3)
    for length in range(1, 70):
        text = "".join(rng.choices("ab", k=length))
        path = [
            list(scores)[piece_id - 1]
            for piece_id in encode_in_chunks(segmenter, text, 5)
        ]
        assert "".join(path) == text and sum(
            map(scores.get, path)
        ) == compute_best_score(text)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 264, 2]),
        (3, [264, None, 40_000]),
        (4, [264, 3 + 0xC3]),
    ]
    df = make_df(spark, "place int, ids array<int>", rows)
    decoded_df = df.select("place", sentence_pieces.decode_ids(model))
    assert_same_rows(decoded_df, list(enumerate(["", "", "a", "a ⁇  ⁇ ", "a�"])))
