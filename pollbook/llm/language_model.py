"""Score documents with a causal self-attention subword model trained on the corpus itself.

The network predicts the frequency class of the next subword, and exact corpus counts give the subword's
probability within its class, so the probabilities of all subwords sum to 1. Training is data-parallel: documents
are split into shards, each task takes gradient steps on its partition of a shard, and Spark averages the weights
before the next shard. Every training token is used, regardless of corpus size.

A word-level unigram model with add-one smoothing is also scored, as a baseline that can be verified exactly.
"""

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log10,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from pollbook.llm.attention import (
    Adam,
    AttentionNetwork,
    ModelConfig,
    sliding_windows,
    iter_window_batches,
)
from pollbook.llm.blocks import (
    SMALL_ARROW_BATCH_CONF,
    RecordBatches,
    Ragged,
    split_batches,
    offsets_from_sizes,
    ragged_from_binary,
    split_words,
)
from pollbook.llm.documents import row_key, text_or_empty
from pollbook.llm.subwords import read_tokenizer_definition, broadcast_encoder
from pollbook.session import default_settings, materialize, repartition_if_small

_NUM_TRAINING_SHARDS = 4
_HELD_OUT_SHARD = -1
_INITIAL_LEARNING_RATE = 0.02
_LEARNING_RATE_DECAY = 0.7
_TEXT_BYTES_PER_BLOCK = 8 << 20
_ID_BYTES_PER_BLOCK = 2 << 20


class SubwordVocabulary(NamedTuple):
    """Maps each subword id to its ``embedding`` index, class (``kind``) and in-class log probability (``within``)."""

    embedding: np.ndarray
    kind: np.ndarray
    within: np.ndarray

    def examples(
        self, ids: Ragged, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return input and target windows, indexed by start offset.

        Every text ends with the same end-of-text id, which also serves as the start token of the next text.
        """
        inputs = np.roll(self.embedding.take(ids.values), 1)
        targets = self.kind.take(ids.values)
        return sliding_windows(inputs, context_length), sliding_windows(
            targets, context_length
        )


def build_vocabulary(
    counts: np.ndarray, config: ModelConfig
) -> tuple[SubwordVocabulary, np.ndarray]:
    """Bucket subwords into classes of roughly equal probability; return the vocabulary and class probabilities.

    The most frequent subwords get dedicated embeddings, and the rest share the remaining ones.
    """
    probs = (counts + 1) / (counts + 1).sum()
    order = np.argsort(-counts, kind="stable")
    rank = np.argsort(order)
    num_dedicated = config.embeddings // 2
    class_ids = ((np.cumsum(probs[order]) - probs[order]) * config.classes).astype(
        np.int32
    )[rank]
    class_probs = np.bincount(class_ids, probs, config.classes)
    embedding_ids = np.where(
        rank < num_dedicated, rank, num_dedicated + rank % num_dedicated
    ).astype(np.int32)
    return (
        SubwordVocabulary(
            embedding_ids, class_ids, np.log(probs / class_probs[class_ids])
        ),
        class_probs,
    )


def _token_id_dtype(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: RecordBatches) -> RecordBatches:
        for block in split_batches(batches, "text", _TEXT_BYTES_PER_BLOCK):
            words, word_ids = split_words(pc.ascii_lower(block["text"]))
            yield pa.record_batch(
                {
                    "word": words,
                    "count": np.bincount(word_ids.values, minlength=len(words)),
                }
            )

    counts = texts.select("text").mapInArrow(count_partition, "word string, count long")
    return materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` top words, using a threshold from a count histogram to avoid a single-task sort."""
    bucket = floor(8 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    over_limit = (
        level
        for (level, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total > limit
    )
    return counts.where(bucket > next(over_limit, -1)).toArrow()


def _encode_texts(
    texts: DataFrame, definition: str, vocab_size: int, frequent_counts: pa.Table
) -> DataFrame:
    """Materialize each text's subword ``ids``, baseline log-count sum over frequent words, and list of rare words."""
    encoder = broadcast_encoder(texts.sparkSession, definition)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        frequent_counts.combine_chunks()
    )

    def encode_partition(batches: RecordBatches) -> RecordBatches:
        log_counts = np.append(
            np.log10(broadcast_counts.value["count"].to_numpy() + 1), 0
        )
        for block in split_batches(batches, "text"):
            lowered = pc.ascii_lower(block["text"])
            words, word_ids = split_words(lowered)
            word_scores = log_counts[
                pc.index_in(words, broadcast_counts.value["word"])
                .fill_null(-1)
                .to_numpy()
            ][word_ids.values]
            is_rare = word_scores == 0
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": encoder()
                    .encode(lowered, vocab_size - 1, (words, word_ids))
                    .to_binary(_token_id_dtype(vocab_size)),
                    "n_words": word_ids.sizes,
                    "n_frequent": np.diff(
                        offsets_from_sizes(~is_rare)[word_ids.bounds]
                    ),
                    "frequent_sum": np.bincount(
                        word_ids.owners, word_scores, len(block)
                    ).astype(float),
                    "rare": pa.ListArray.from_arrays(
                        offsets_from_sizes(is_rare)[word_ids.bounds],
                        words.take(word_ids.values[is_rare]),
                    ),
                    "share": block["share"],
                }
            )

    baseline_schema = (
        "n_words long, n_frequent long, frequent_sum double, rare array<string>"
    )
    encoded = texts.mapInArrow(
        encode_partition, f"doc_id long, ids binary, {baseline_schema}, share int"
    )
    return materialize(
        encoded.withColumn("row", monotonically_increasing_id()),
        "subwords",
        partition_by=["share"],
    )


def _sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task ``vector`` rows element-wise without collecting them all on one node."""
    sums = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
        .toArrow()
    )
    return np.bincount(sums["pos"].to_numpy(), sums["sum"].to_numpy(), length)


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"vector": pa.array([vector.astype(float)])})


def _count_subwords(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: RecordBatches) -> RecordBatches:
        counts = np.zeros(vocab_size)
        for block in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
            counts += np.bincount(
                ragged_from_binary(block["ids"], _token_id_dtype(vocab_size)).values,
                minlength=vocab_size,
            )
        yield _vector_to_batch(counts)

    return _sum_vectors(
        encoded.select("ids").mapInArrow(count_partition, "vector array<double>"),
        vocab_size,
    )


def _train_on_shard(
    shard: DataFrame,
    vocab: SubwordVocabulary,
    config: ModelConfig,
    weights: np.ndarray,
    lr: float,
) -> np.ndarray:
    """Train each partition starting from ``weights``, then average the results weighted by token count."""

    def train_partition(batches: RecordBatches) -> RecordBatches:
        network = AttentionNetwork(config, weights)
        rng = np.random.default_rng(0)
        num_tokens = 0
        optimiser = Adam(network.weights, lr)
        for block in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
            ids = ragged_from_binary(block["ids"], _token_id_dtype(len(vocab.kind)))
            inputs, targets = vocab.examples(ids, config.context)
            for _, starts, mask in iter_window_batches(
                ids, config.context, config.context, rng
            ):
                optimiser.step(network.gradient(inputs[starts], targets[starts], mask))
            num_tokens += len(ids.values)
        if num_tokens:
            yield _vector_to_batch(np.append(network.weights, 1.0) * num_tokens)

    sums = _sum_vectors(
        shard.select("ids").mapInArrow(train_partition, "vector array<double>"),
        len(weights) + 1,
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else weights


def _train_model(
    encoded: DataFrame, vocab_size: int, config: ModelConfig, epochs: int
) -> tuple[SubwordVocabulary, np.ndarray]:
    vocab, class_probs = build_vocabulary(
        _count_subwords(encoded.where(col("share") != _HELD_OUT_SHARD), vocab_size),
        config,
    )
    network = AttentionNetwork(config)
    network.bias[:] = np.log(class_probs + 1e-9)
    weights = network.weights
    for step in range(epochs * _NUM_TRAINING_SHARDS):
        lr = _INITIAL_LEARNING_RATE * _LEARNING_RATE_DECAY ** (step / epochs)
        weights = _train_on_shard(
            encoded.where(col("share") == step % _NUM_TRAINING_SHARDS),
            vocab,
            config,
            weights,
            lr,
        )
    return vocab, weights


def _score_encoded(
    encoded: DataFrame,
    vocab: SubwordVocabulary,
    config: ModelConfig,
    weights: np.ndarray,
) -> DataFrame:
    """Replace ``ids`` with their log10 probability (``score``) and count (``n_subwords``)."""

    def score_partition(batches: RecordBatches) -> RecordBatches:
        network = AttentionNetwork(config, weights)
        for block in split_batches(batches, "ids", _ID_BYTES_PER_BLOCK):
            ids = ragged_from_binary(block["ids"], _token_id_dtype(len(vocab.kind)))
            inputs, targets = vocab.examples(ids, config.context)
            totals = np.add.reduceat(vocab.within.take(ids.values), ids.bounds[:-1])
            for text_indices, starts, mask in iter_window_batches(
                ids, config.context, config.stride
            ):
                first_scored = mask[0].argmax()
                log_probs = network.log_probabilities(
                    inputs[starts], targets[starts, first_scored:]
                )
                np.add.at(
                    totals,
                    text_indices,
                    (log_probs * mask[:, first_scored:])
                    @ np.ones(config.context - first_scored),
                )
            scores = block.drop_columns("ids").append_column(
                "score", pa.array(totals / np.log(10))
            )
            yield scores.append_column("n_subwords", pa.array(ids.sizes))

    return encoded.mapInArrow(
        score_partition,
        f"{encoded.drop('ids').schema.toDDL()}, score double, n_subwords long",
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: str | None = None,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Train on all documents where ``held_out`` is not true, then score every full text after ASCII lowercasing.

    Returns ``doc_id``, ``held_out`` and:

    - ``score``: the model's log10 probability of the text's ``n_subwords``, including the end-of-text token.
    - ``base_score``: the log10 probability under the add-one baseline, whose ``n_tokens`` are the words split on
      ASCII whitespace plus the end-of-text token. ``n_known`` of them occur among the ``train_tokens``.

    A null or empty text consists of the end-of-text token only. Duplicate rows are each counted and returned, null
    ids stay null, other columns are ignored and empty input returns no rows. Without training rows the network
    stays untrained. Counts for at most ``frequent_words`` words are broadcast and the rest are joined, so that
    setting does not affect the results.
    """
    definition = read_tokenizer_definition(tokenizer)
    vocab_size = Tokenizer.from_str(definition).get_vocab_size() + 1
    # Each shard is about three times the size of all earlier ones combined, since task weights diverge most early on.
    shard = floor(
        log(4.0, pmod(xxhash64(row_key()), lit(4**_NUM_TRAINING_SHARDS - 1)) + 1.5)
    ).cast("int")
    texts = documents.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        when(held_out, _HELD_OUT_SHARD).otherwise(shard).alias("share"),
    )
    is_held_out = col("share") == _HELD_OUT_SHARD
    with default_settings(documents.sparkSession, SMALL_ARROW_BATCH_CONF):
        counts = _count_words(repartition_if_small(texts.where(~is_held_out)))
        frequent_counts = _most_frequent_words(counts, frequent_words)
        encoded = _encode_texts(
            repartition_if_small(texts), definition, vocab_size, frequent_counts
        )

    num_train_docs = encoded.where(~is_held_out).count()
    total_words, distinct_words = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    rare_stats = (
        encoded.select("row", explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_sum")
        )
    )
    num_tokens = col("n_words") + 1
    log_numerator = (
        col("frequent_sum")
        + zeroifnull("rare_sum")
        + float(np.log10(num_train_docs + 1))
    )
    denominator = (
        total_words + num_train_docs + distinct_words + bool(num_train_docs) + 1
    )
    vocab, weights = _train_model(encoded, vocab_size, config, epochs)
    scored = _score_encoded(encoded.drop("rare"), vocab, config, weights)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        is_held_out.alias("held_out"),
        num_tokens.alias("n_tokens"),
        (col("n_frequent") + zeroifnull("n_rare") + int(num_train_docs > 0)).alias(
            "n_known"
        ),
        lit(total_words + num_train_docs).cast("long").alias("train_tokens"),
        (log_numerator - num_tokens * float(np.log10(denominator))).alias("base_score"),
        "score",
        "n_subwords",
    )
