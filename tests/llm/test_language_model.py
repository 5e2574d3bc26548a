"""Check attention gradients against finite differences, and both scores against their definitions."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pollbook.llm.attention import AttentionNetwork, ModelConfig, iter_window_batches
from pollbook.llm.blocks import ragged_arange
from pollbook.llm.language_model import build_vocabulary, score_documents
from pollbook.llm.queries import language_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows

SMALL_SHAPE = ModelConfig(width=4, context=5, stride=3, embeddings=6, classes=3)


@pytest.fixture
def network():
    return AttentionNetwork(
        SMALL_SHAPE,
        np.random.default_rng(1).normal(
            0, 0.7, len(AttentionNetwork(SMALL_SHAPE).weights)
        ),
    )


def reference_unigram_scores(rows, is_held_out):
    def tokenize(text):
        return [
            *re.findall(
                "[^ \t-\r]+",
                re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
            ),
            None,
        ]

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def assert_matches_baseline(scored_rows, expected):
    actual = sorted((tuple(row)[:6] for row in scored_rows), key=str)
    assert actual == [
        (*row[:5], pytest.approx(row[5], rel=1e-9)) for row in sorted(expected, key=str)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets, mask = (rng.integers(0, high, (5, 5)) for high in (6, 3, 2))

    def loss(weights):
        return -(
            AttentionNetwork(SMALL_SHAPE, weights).log_probabilities(inputs, targets)
            * mask
        ).sum()

    deltas = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(inputs, targets, mask == 1) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_token_score_depends_only_on_preceding_tokens(network):
    original, modified = network.log_probabilities(
        np.array([[0, 1, 2, 3, 4], [0, 1, 5, 3, 4]]), np.zeros((2, 5), int)
    )
    assert np.isclose(original, modified, rtol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_skipping_context_only_positions_preserves_scores(network):
    inputs, targets = (
        np.random.default_rng(3).integers(0, high, (7, 5)) for high in (6, 3)
    )
    all_log_probs = network.log_probabilities(inputs, targets)
    assert network.log_probabilities(inputs, targets[:, 2:]) == pytest.approx(
        all_log_probs[:, 2:]
    )


def test_first_window_in_batch_has_earliest_scored_position():
    masks = [
        mask
        for _, _, mask in iter_window_batches(
            ragged_arange(np.arange(1, 1000)), context=5, stride=3
        )
    ]
    assert {mask[0].argmax() for mask in masks} == {0, 2}
    assert not any(mask[:, : mask[0].argmax()].any() for mask in masks)


def test_subword_probabilities_sum_to_one(network):
    vocabulary, _ = build_vocabulary(np.array([9, 0, 4, 4, 0, 7, 1, 2]), SMALL_SHAPE)
    inputs = np.arange(25).reshape(5, 5) % 6
    log_probs = [
        network.log_probabilities(inputs, np.full((5, 5), class_id)) + in_class_log_prob
        for _, class_id, in_class_log_prob in zip(*vocabulary)
    ]
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(np.ones((5, 5)))


@pytest.mark.parametrize(("context", "stride"), [(5, 3), (4, 4), (6, 1)])
def test_sliding_windows_score_each_token_exactly_once(context, stride):
    texts = ragged_arange(np.array([*range(1, 14), 5000]))
    positions = [
        (starts[:, None] + np.arange(context))[mask]
        for _, starts, mask in iter_window_batches(texts, context, stride)
    ]
    assert sorted(np.concatenate(positions)) == list(range(len(texts.values)))


def test_edge_case_rows_match_baseline_with_small_broadcast_vocabulary(spark):
    rows = [*EDGE_CASE_ROWS, (7, "The SAME row, but unseen"), (8, "THE the the")]
    scored_rows = score_documents(
        documents(spark, rows), col("doc_id").isin(2, 7), frequent_words=3
    ).collect()
    assert_matches_baseline(
        scored_rows, reference_unigram_scores(rows, lambda doc_id: doc_id in (2, 7))
    )
    first, second = (row.score for row in scored_rows if row.doc_id == 4)
    assert first == pytest.approx(second)


def test_handles_empty_training_set_and_empty_input(spark):
    rows = [(1, "all held out")]
    assert_matches_baseline(
        score_documents(documents(spark, rows), lit(True)).collect(),
        reference_unigram_scores(rows, lambda _: True),
    )
    assert score_documents(documents(spark, []), lit(False)).isEmpty()


def test_model_learns_dependency_that_requires_attention(spark):
    """Each animal determines the verb two words later."""
    verbs = {"cat": "purr", "dog": "bark", "bird": "sing", "fish": "swim"}
    rng = random.Random(0)

    def make_text(verbs_match):
        animals = rng.choices(list(verbs), k=500)
        return " ".join(
            f"{animal} can {verbs[animal if verbs_match else rng.choice(animals)]}"
            for animal in animals
        )

    rows = [(doc_id, make_text(doc_id != 1)) for doc_id in range(600)]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") < 2, epochs=2
    ).where("held_out")
    matching_score, random_score = (
        row.score / 500 for row in scored_df.orderBy("doc_id").collect()
    )
    assert random_score < -1.3 and matching_score > -0.9


def test_query_matches_baseline(spark, sample):
    rows = read_stored_rows(sample(0.001), "documents", "doc_id", "text")
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_matches_baseline(language_scores(spark, sample(0.001)).collect(), expected)
