"""Tests for the toxicity network: gradients, sliding windows and accuracy on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import toxicity
from quarterbook.llm.toxicity_inputs import Vocabulary, tokenize_alphanumeric
from quarterbook.llm.toxicity_network import NetworkSettings, ToxicityNetwork
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

# Made-up words used as placeholders for real insults.
INSULTS = ["grumblefax", "snarkwit", "blorthead"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(count, seed):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.3) for _ in range(count)]
    texts = []
    for label in labels:
        words = generate_text(rng, rng.randrange(5, 150)).split()
        for _ in range(label * rng.randrange(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def network(spark):
    texts, labels = make_labelled_texts(400, seed=1)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, labels[2]),
        (400, 1),
        (9999, 1),
    ]
    return toxicity.train_toxicity(
        with_edge_case_rows(documents(spark, texts + EDGE_CASE_TEXTS)),
        make_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_case_labels]),
    )


def test_classifies_held_out_texts_accurately(network):
    texts, labels = make_labelled_texts(300, seed=2)
    assert np.mean((network.score(pa.array(texts)) >= 0.5) == labels) >= 0.98


@pytest.mark.parametrize("place", [0, 10_000, 20_000])
def test_detects_toxic_passage_anywhere_in_long_text(network, place):
    words = generate_text(random.Random(3), 20_000).split()
    words_with_insults = [
        *words[:place],
        "GRUMBLEFAX!!",
        "you,snarkwit",
        *INSULTS,
        *words[place:],
    ]
    clean_score, toxic_score = network.score(
        pa.array([" ".join(words), " ".join(words_with_insults)])
    )
    assert clean_score < 0.5 <= toxic_score


def test_generalizes_to_out_of_vocabulary_spelling_variant(network):
    clean_score, variant_score = network.score(
        pa.array(["ol la other mi", "ol la grumblefaxes mi"])
    )
    assert clean_score < 0.5 <= variant_score


def test_windows_overlap_and_cover_every_word(network):
    offsets = np.cumsum([0, 0, 1, 64, 65, 113, 1000])
    windows = network.windows(offsets)
    coverage = np.zeros(offsets[-1], int)
    for start, length in zip(windows.starts, windows.lengths):
        coverage[start : start + length] += 1
    assert set(coverage) == {1, 2} and list(np.diff(windows.offsets)) == [
        0,
        1,
        1,
        2,
        3,
        21,
    ]


def test_score_is_independent_of_other_texts_in_batch(network):
    texts = make_labelled_texts(8, seed=4)[0] + EDGE_CASE_TEXTS
    unbatched_scores = [
        network.score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert network.score(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-5)
    assert unbatched_scores[8:11] == [0, 0, 0]


def test_drops_only_toxic_rows(spark, network):
    docs_df = with_edge_case_rows(
        documents(spark, ["ol snarkwit la blorthead", *EDGE_CASE_TEXTS])
    )
    filtered_df = toxicity.drop_toxic(docs_df, network)
    assert [row.doc_id for row in docs_df.exceptAll(filtered_df).collect()] == [0]


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    model = toxicity.train_toxicity(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.score(pa.array([*EDGE_CASE_TEXTS, "word " * 5000])).max() < 0.5


def test_gradients_match_finite_differences():
    texts, labels = make_labelled_texts(6, seed=5)
    words = tokenize_alphanumeric(pa.array(texts))
    labels = np.array(labels)
    settings = NetworkSettings(
        window_words=8, stride_words=6, hidden_size=3, embedding_size=2
    )
    network = ToxicityNetwork(Vocabulary.choose(words, labels, 20), settings)
    rng = np.random.default_rng(0)
    network.weights = {
        name: rng.normal(0, 0.7, w.shape) for name, w in network.weights.items()
    }
    batch = (
        network.vocabulary.inputs(words.distinct),
        words.codes,
        words.offsets,
        labels,
    )
    _, gradients = network.loss_and_gradients(*batch)
    for name, weights in network.weights.items():
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = network.loss_and_gradients(*batch)[0]
        weights -= 2 * delta
        loss_minus = network.loss_and_gradients(*batch)[0]
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        ), name
