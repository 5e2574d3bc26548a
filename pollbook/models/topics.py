"""Latent Dirichlet allocation (LDA) on hashed words, fitted by variational EM (Blei, Ng and Jordan, 2003).

Each pass scans all documents. Tasks infer topic mixtures one block of documents at a time, and Spark sums the
expected counts per topic and hash bucket. Only those sums are collected to the driver, so the model size is
independent of the corpus size.

Each row of a documents DataFrame holds a non-empty array of distinct hash ``buckets`` and their word ``counts``.
A model is an array with one row of bucket probabilities per topic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from pollbook.session import run_concurrently

NUM_HASH_BUCKETS = 1 << 15

_TRAINING_PASSES = 20
_TRIALS, _TRIAL_PASSES = 4, 3
_INFERENCE_STEPS = 20
_DOCUMENTS_PER_BLOCK = 64
# Keep the smoothing prior small so that the many empty buckets do not outweigh the words of a small corpus.
_PRIOR_COUNT = 0.001


def hash_bucket(word: Column | str) -> Column:
    """Return the feature hashing bucket of a word."""
    return pmod(xxhash64(word), lit(NUM_HASH_BUCKETS)).cast("int")


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(values))`` with two recurrence steps followed by the asymptotic series.

    The exponent is clamped to avoid slow subnormal arithmetic.
    """
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(
        np.maximum(-1 / values - 1 / (values + 1), -25)
    )


class _TopicInference:
    """Variational inference for a block of documents. ``mixtures`` has one column of topic weights per document."""

    def __init__(self, block: pa.RecordBatch, model: np.ndarray):
        self._sizes = pc.list_value_length(block["buckets"]).to_numpy()
        self.buckets = block["buckets"].flatten().to_numpy()
        self._counts = block["counts"].flatten().to_numpy().astype(np.float32)
        self._chances = model.take(self.buckets, axis=1)
        doc_offsets = np.cumsum(self._sizes) - self._sizes
        topic_counts = np.ones((len(model), len(block)), np.float32)
        for _ in range(_INFERENCE_STEPS):
            self.expected = self._weighted(_exp_digamma(topic_counts))
            self.expected *= self._counts / self.expected.sum(axis=0)
            topic_counts = np.add.reduceat(
                self.expected, doc_offsets, axis=1
            ) + 1 / len(model)
        self.mixtures = topic_counts / topic_counts.sum(axis=0, dtype=float)

    def _weighted(self, topic_weights: np.ndarray) -> np.ndarray:
        weighted = np.repeat(topic_weights, self._sizes, axis=1)
        return np.multiply(weighted, self._chances, out=weighted)

    def log_likelihoods(self) -> np.ndarray:
        """Return the log likelihood of each (document, bucket) entry under the inferred mixtures."""
        return self._counts * np.log(self._weighted(self.mixtures).sum(axis=0))


def _iter_document_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from pa.table(batch).to_batches(_DOCUMENTS_PER_BLOCK)


def _run_em_step(documents: DataFrame, model: np.ndarray) -> tuple[float, np.ndarray]:
    """Run one EM iteration and return the log likelihood under ``model`` and the updated model."""
    stat_columns = ["likelihood", *(f"topic_{topic}" for topic in range(len(model)))]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((len(stat_columns), NUM_HASH_BUCKETS))
        for block in _iter_document_blocks(batches):
            inference = _TopicInference(block, model)
            for total, values in zip(
                partial_sums,
                [inference.log_likelihoods(), *inference.expected],
                strict=True,
            ):
                total += np.bincount(inference.buckets, values, NUM_HASH_BUCKETS)
        nonzero_buckets = np.flatnonzero(partial_sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *partial_sums[:, nonzero_buckets]],
            names=["bucket", *stat_columns],
        )

    schema = ", ".join(["bucket long", *(f"{name} double" for name in stat_columns)])
    totals_df = (
        documents.select("buckets", "counts")
        .mapInArrow(run_e_step, schema)
        .groupBy("bucket")
        .sum(*stat_columns)
    )
    buckets, log_likelihoods, *expected_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    counts = np.full(model.shape, _PRIOR_COUNT)
    counts[:, buckets] += expected_counts
    return log_likelihoods.sum(), _normalise_rows(counts)


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _train_model(
    documents: DataFrame, model: np.ndarray, passes: int
) -> tuple[float, np.ndarray]:
    for _ in range(passes):
        log_likelihood, model = _run_em_step(documents, model)
    return log_likelihood, model


def fit_topics(documents: DataFrame, topics: int) -> np.ndarray:
    """Fit an LDA model from the best of several random initialisations, chosen by log likelihood.

    A poor initialisation can permanently merge two distinct topics.
    """
    if topics < 1:
        raise ValueError("A model has at least one topic.")
    initial_models = (
        _normalise_rows(
            np.random.default_rng(seed).gamma(100, size=(topics, NUM_HASH_BUCKETS))
        )
        for seed in range(_TRIALS)
    )
    trials = (
        partial(_train_model, documents, initial_model, _TRIAL_PASSES)
        for initial_model in initial_models
    )
    _, best_model = max(
        run_concurrently(documents.sparkSession, *trials), key=lambda trial: trial[0]
    )
    return _train_model(documents, best_model, _TRAINING_PASSES - _TRIAL_PASSES)[1]


def _columns_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )


def bucket_weights(spark: SparkSession, model: np.ndarray) -> DataFrame:
    """Convert the model to a DataFrame with the ``weight`` of each ``bucket`` in each ``topic``."""
    buckets_df = spark.createDataFrame(
        pa.table(
            {
                "bucket": np.arange(NUM_HASH_BUCKETS),
                "weights": _columns_to_list_array(model),
            }
        )
    )
    return buckets_df.select("bucket", posexplode("weights").alias("topic", "weight"))


def infer_mixtures(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Return one row per document and ``topic``, replacing the word counts with a ``weight``.

    Each document's weights sum to 1.
    """
    passthrough_schema = documents.drop("buckets", "counts").schema

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_document_blocks(batches):
            yield block.select(passthrough_schema.names).append_column(
                "weights",
                _columns_to_list_array(_TopicInference(block, model).mixtures),
            )

    mixtures_df = documents.mapInArrow(
        infer_partition, f"{passthrough_schema.toDDL()}, weights array<double>"
    )
    return mixtures_df.select(
        *passthrough_schema.names, posexplode("weights").alias("topic", "weight")
    )
