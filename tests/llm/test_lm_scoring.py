"""Tests for the language model: exact counts, normalized probabilities and held-out scores."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quarterbook.llm import lm_scoring
from quarterbook.llm.log_bilinear import LogBilinear, ModelSettings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
    words_of,
)

# Small enough that most words fall back to suffix classes and are looked up through the join.
TINY_MODEL_SETTINGS = ModelSettings(
    embedded_words=6, word_classes=4, ending_classes=5, lookup_words=12
)


@pytest.mark.parametrize(
    "training",
    [[], [*EDGE_CASE_TEXTS, "x" * 100, generate_text(random.Random(1), 30_000)]],
)
def test_counts_and_base_scores_are_exact(spark, training):
    counts = Counter(token for text in training for token in [*words_of(text), None])
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        generate_text(random.Random(2), 500, vocabulary=900),
    ]
    docs = with_edge_case_rows(documents(spark, texts))
    model = lm_scoring.train_language_model(
        documents(spark, training), TINY_MODEL_SETTINGS
    )

    expected = []
    for row in docs.collect():
        token_counts = [counts[token] for token in [*words_of(row.text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        expected.append(
            (
                row.doc_id,
                len(token_counts),
                sum(c > 0 for c in token_counts),
                base_score,
            )
        )
    scored = lm_scoring.score_documents(docs, model).collect()
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_class_masses_match_smoothed_counts_and_probabilities_sum_to_one(spark):
    texts = [generate_text(random.Random(3), 3000), "a b"]
    counts = Counter(
        token for text in texts for token in [*words_of(text), lm_scoring.END]
    )
    model = lm_scoring.train_language_model(
        documents(spark, texts), TINY_MODEL_SETTINGS
    )
    top_words = model.lexicon.words.to_pylist()[:5]
    suffixes = model.lexicon.endings.to_pylist()
    expected_masses = [0.0] * len(top_words) + [0.1] * (len(suffixes) + 1)
    for word, count in counts.items():
        suffix_class = len(top_words) + [*suffixes, word[-2:]].index(word[-2:])
        expected_masses[
            top_words.index(word) if word in top_words else suffix_class
        ] += (count + 0.1)
    assert model.class_masses == pytest.approx(expected_masses)

    contexts = np.tile([3, 12, 0, 14], (TINY_MODEL_SETTINGS.classes, 1))
    class_log_probs = model.network.log_probabilities(
        contexts, np.arange(TINY_MODEL_SETTINGS.classes)
    )
    assert np.exp(class_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_model_learns_word_order(spark):
    rng = random.Random(4)
    word_choices = (
        ["cats", "dogs"],
        ["chase", "see"],
        ["small", "old"],
        ["birds", "mice"],
    )
    texts = [
        " ".join(rng.choice(choices) for choices in word_choices * 50)
        for _ in range(201)
    ]
    model = lm_scoring.train_language_model(documents(spark, texts[1:]).repartition(3))
    shuffled_text = " ".join(rng.sample(texts[0].split(), 200))
    scores_df = lm_scoring.score_documents(
        documents(spark, [texts[0], shuffled_text]), model
    )
    ordered, shuffled = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score < ordered.base_score < ordered.score and ordered.perplexity < 3
    )


def test_contrastive_loss_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    model = LogBilinear(
        TINY_MODEL_SETTINGS,
        np.full(TINY_MODEL_SETTINGS.classes, 1 / TINY_MODEL_SETTINGS.classes),
    )
    contexts = rng.integers(0, 17, (40, 4))
    targets = rng.integers(0, TINY_MODEL_SETTINGS.classes, 40)
    noise = np.array([1, 1, 7])

    def compute_loss(parameters):
        parts = np.split(
            parameters,
            np.cumsum([math.prod(shape) for shape in TINY_MODEL_SETTINGS.shapes]),
        )
        inputs, positions, outputs = map(np.reshape, parts, TINY_MODEL_SETTINGS.shapes)
        predicted = inputs[contexts].reshape(40, -1) @ positions
        logits = predicted @ outputs[:, :-1].T + outputs[:, -1] - np.log(len(noise))
        target_logits = logits[np.arange(40), targets]
        noise_logits = logits[:, noise]
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        ) / 40

    delta = rng.normal(0, 1e-6, len(model.parameters))
    finite_difference = (
        compute_loss(model.parameters + delta) - compute_loss(model.parameters - delta)
    ) / 2
    assert model.gradient(contexts, targets, noise) @ delta == pytest.approx(
        finite_difference, rel=1e-3
    )
