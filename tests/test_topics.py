"""Test the topic model against a reference implementation that processes one document at a time."""

import math

import numpy as np
import pytest

from pollbook.models.topics import (
    NUM_HASH_BUCKETS,
    bucket_weights,
    fit_topics,
    infer_mixtures,
)
from tests.building import collect_sorted


def documents(spark, term_counts):
    rows = [
        (doc_id, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for doc_id, row in enumerate(term_counts)
    ]
    return spark.createDataFrame(
        rows, "number int, buckets array<int>, counts array<long>"
    )


def reference_topic_mixture(term_counts, model):
    topic_counts = np.ones(len(model))
    for _ in range(200):
        digammas = [
            (math.lgamma(value + 1e-6) - math.lgamma(value - 1e-6)) / 2e-6
            for value in topic_counts
        ]
        topic_weights = model.T * np.exp(digammas)
        topic_counts = term_counts @ (
            topic_weights / topic_weights.sum(axis=1, keepdims=True)
        ) + 1 / len(model)
    return topic_counts / topic_counts.sum()


def generate_synthetic_corpus(num_docs):
    rng = np.random.default_rng(0)
    true_topics = np.kron(np.eye(3), rng.dirichlet([5] * 8)) + 1e-4
    true_topics /= true_topics.sum(axis=1, keepdims=True)
    return true_topics, np.array(
        [
            rng.multinomial(80, mixture @ true_topics)
            for mixture in rng.dirichlet([0.2] * 3, num_docs)
        ]
    )


def test_inferred_mixtures_match_per_document_reference(spark):
    true_topics, term_counts = generate_synthetic_corpus(150)
    term_counts[:2] = np.eye(2, 24, dtype=int) * [[1], [5_000_000]]
    model = np.pad(true_topics, [(0, 0), (0, NUM_HASH_BUCKETS - 24)]).astype(np.float32)
    actual = collect_sorted(
        infer_mixtures(documents(spark, term_counts).coalesce(1), model),
        "number",
        "topic",
        "weight",
    )
    expected = [reference_topic_mixture(row, true_topics) for row in term_counts]
    np.testing.assert_allclose(
        np.array(actual)[:, 2].reshape(-1, 3), expected, atol=1e-3
    )


def test_fit_recovers_true_topics_from_mixed_documents(spark):
    true_topics, term_counts = generate_synthetic_corpus(300)
    model = fit_topics(documents(spark, term_counts).coalesce(2), topics=3)
    np.testing.assert_allclose(
        model[model.argmax(axis=1).argsort(), :24], true_topics, atol=0.02
    )
    totals_df = (
        bucket_weights(spark, model)
        .groupBy("topic")
        .sum("weight")
        .toDF("topic", "total")
    )
    assert collect_sorted(totals_df) == [
        (topic, pytest.approx(1)) for topic in range(3)
    ]
