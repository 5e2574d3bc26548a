"""Score documents for toxicity using fuzzy lexicon matching, weighting each hit by its context.

The lexicon starts from a few seed terms and is extended with toxic words and stems learned from labelled
documents in any language. A hit counts as abuse unless its context marks it as quoted or reported speech, and
counts double near a second-person word. A logistic model converts the per-text totals into a probability.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    left,
    lit,
    log,
    make_valid_utf8,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from pollbook.llm.blocks import (
    RecordBatches,
    Ragged,
    split_batches,
    cache_per_worker,
    split_words,
)
from pollbook.llm.documents import bounded_sample, text_or_empty
from pollbook.llm.lexicon import NO_MATCH, LexiconAutomaton, Term
from pollbook.llm.minhash import group_near_duplicates
from pollbook.operators.grouping import top_n_per_group
from pollbook.session import prepare_for_join, materialize

# Common English insults, used by default unless the labels contradict them.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scum",
    "scumbag",
    "stupid",
)
# Context cues for direct address and reported speech.
_SECOND_PERSON_WORDS = (
    "du",
    "dich",
    "toi",
    "tu",
    "tú",
    "u",
    "ur",
    "vous",
    "you",
    "your",
    "yourself",
)
_REPORTED_SPEECH_WORDS = (
    "called",
    "insult",
    "phrase",
    "quote",
    "quoted",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "words",
    "wrote",
)

_TOKEN_SEPARATOR_PATTERN = r"[^\pL\pM\pN@$*]+|^[@*]+|\*+$"
_OPENING_QUOTE_PATTERN = "^[^\\pL\\pN]*[\"'«‘“„]"
_CLOSING_QUOTE_PATTERN = "[\"'»’“”][^\\pL\\pN]*$"
_QUOTE_WORDS, _CUE_WORDS = 16, 4
# Fraction of a hit's weight attributed to quotation when it is inside quotes or follows a reported-speech cue.
_IN_QUOTES, _AFTER_REPORT = 0.75, 0.25
_WEIGHT_PER_EDIT = 0.7

_STEM_LENGTHS = range(4, 9)
_CANDIDATES_SCHEMA = "term string, stem boolean, strength double"
_MIN_PRECISION = 0.9
_TERMS_PER_VOUCHER, _MIN_VOUCHERS = 3, 2
# Prior weights for the intercept, abuse total, abuse density and quotation total.
_PRIOR_WEIGHTS = (-5.0, 2.0, 1.5, -0.5)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``terms`` (strongest first), benign ``lookalikes`` excluded from matching, and logistic ``weights``."""

    terms: tuple[Term, ...]
    lookalikes: tuple[str, ...] = ()
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def _build_term(spelling: str, is_stem: bool = False) -> Term:
    """Build a term with a length-based edit distance. Short terms allow no edits, as they would match other words."""
    return Term(spelling, is_stem, edits=(len(spelling) >= 5) + (len(spelling) >= 9))


def build_seed_model(seeds: Sequence[str] = SEED_TERMS) -> ToxicityModel:
    """Build a model from seed terms alone, for use when no labels are available."""
    return ToxicityModel(tuple(_build_term(seed.lower()) for seed in seeds))


def _split(texts: pa.Array) -> tuple[pa.Array, Ragged, pa.Array, Ragged]:
    """Split texts into words, then split the words on punctuation into lowercase tokens."""
    words, text_words = split_words(texts)
    return (
        words,
        text_words,
        *split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(words), _TOKEN_SEPARATOR_PATTERN, " "
            )
        ),
    )


def _broadcast_automaton(
    spark: SparkSession, terms: Sequence[Term]
) -> Callable[[], LexiconAutomaton]:
    return cache_per_worker(spark, LexiconAutomaton, [tuple(term) for term in terms])


def _broadcast_matcher(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[], tuple[LexiconAutomaton, frozenset[str]]]:
    def build_matcher(
        terms: Sequence[tuple], lookalikes: Sequence[str]
    ) -> tuple[LexiconAutomaton, frozenset[str]]:
        return LexiconAutomaton(terms), frozenset(lookalikes)

    return cache_per_worker(
        spark, build_matcher, [tuple(term) for term in model.terms], model.lookalikes
    )


def _extract_features(
    texts: pa.Array, automaton: LexiconAutomaton, lookalikes: frozenset[str]
) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in the order of ``_PRIOR_WEIGHTS``."""
    words, text_words, tokens, word_tokens = _split(texts)

    def is_token_in(cue_words: Sequence[str]) -> np.ndarray:
        return pc.is_in(tokens, pa.array(cue_words, tokens.type)).to_numpy(
            zero_copy_only=False
        )

    def sum_per_word(token_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            word_tokens.owners, token_values[word_tokens.values], len(words)
        )

    terms, edits = automaton.match(tokens)
    is_hit = terms != NO_MATCH
    matched_indices = np.flatnonzero(is_hit)
    is_hit[matched_indices] = [
        token not in lookalikes for token in tokens.take(matched_indices).to_pylist()
    ]
    word_weights = sum_per_word(is_hit * _WEIGHT_PER_EDIT**edits)
    hits = np.flatnonzero((word_weights > 0)[text_words.values])
    hit_weights = word_weights[text_words.values[hits]]
    text_indices = np.searchsorted(text_words.bounds, hits, "right") - 1

    def get_cue_distances(
        is_cue: np.ndarray, side: str = "right"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's distance to the previous and next cue word in its text.

        A hit that is itself a cue counts as the previous one if ``side`` is "right", and as the next if "left".
        """
        cue_positions = np.concatenate(
            [
                [-1],
                np.flatnonzero(np.asarray(is_cue)[text_words.values]),
                [len(text_words.values)],
            ]
        )
        next_cue = np.searchsorted(cue_positions, hits, side)
        prev_distance = np.where(
            cue_positions[next_cue - 1] >= text_words.bounds[text_indices],
            hits - cue_positions[next_cue - 1],
            np.inf,
        )
        return prev_distance, np.where(
            cue_positions[next_cue] < text_words.bounds[text_indices + 1],
            cue_positions[next_cue] - hits,
            np.inf,
        )

    since_open_quote, _ = get_cue_distances(
        pc.match_substring_regex(words, _OPENING_QUOTE_PATTERN)
    )
    since_close_quote, until_close_quote = get_cue_distances(
        pc.match_substring_regex(words, _CLOSING_QUOTE_PATTERN), "left"
    )
    is_quoted = (since_open_quote < since_close_quote) & (
        np.maximum(since_open_quote, until_close_quote) <= _QUOTE_WORDS
    )
    is_reported = (
        get_cue_distances(sum_per_word(is_token_in(_REPORTED_SPEECH_WORDS)) > 0)[0]
        <= np.where(is_quoted, since_open_quote, 0) + _CUE_WORDS
    )
    is_addressed = (
        np.minimum(
            *get_cue_distances(sum_per_word(is_token_in(_SECOND_PERSON_WORDS)) > 0)
        )
        <= _CUE_WORDS
    )
    quote_fraction = _IN_QUOTES * is_quoted + _AFTER_REPORT * is_reported
    abuse_totals = np.bincount(
        text_indices,
        hit_weights * (1 - quote_fraction) * (1 + is_addressed),
        len(texts),
    )
    quote_totals = np.bincount(text_indices, hit_weights * quote_fraction, len(texts))
    abuse_per_100_words = 100 * abuse_totals / (text_words.sizes + 10)
    return np.stack(
        [
            np.ones(len(texts)),
            np.log1p(abuse_totals),
            np.sqrt(abuse_per_100_words),
            np.log1p(quote_totals),
        ],
        axis=1,
    )


def _predict_probability(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * weights).sum(axis=1) / 2)


def _with_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each example's ``group`` of near-duplicates with the same label, and the group size as ``copies``."""
    members = group_near_duplicates(examples, "example", within="toxic")
    group_sizes = prepare_for_join(
        members.groupBy("group").agg(F.count("*").alias("copies")), "group-sizes"
    )
    grouped = examples.join(
        materialize(members.join(group_sizes, "group"), "labelled-groups"),
        "example",
        "left",
    )
    return grouped.withColumns(
        {"group": coalesce("group", "example"), "copies": coalesce("copies", lit(1))}
    )


def _distinct_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tokens, then the text indices and token indices of all distinct (text, token) pairs."""
    _, text_words, tokens, word_tokens = _split(texts)
    text_tokens = text_words.expand(word_tokens)
    pairs = np.sort(text_tokens.owners << 32 | text_tokens.values)
    return tokens, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per distinct ``word`` in each ``example``."""

    def explode_words(batches: RecordBatches) -> RecordBatches:
        for batch in split_batches(batches, "text"):
            tokens, text_indices, token_indices = _distinct_tokens(batch["text"])
            yield batch.select(["example", "group", "toxic"]).take(
                text_indices
            ).append_column("word", tokens.take(token_indices))

    return examples.mapInArrow(
        explode_words, "example long, group long, toxic boolean, word string"
    )


def _count_word_groups(examples: DataFrame) -> DataFrame:
    """Count the example groups that contain each ``word`` (``seen``) and how many of them are ``toxic``."""

    def count_words(batches: RecordBatches) -> RecordBatches:
        for batch in split_batches(batches, "text", 8 << 20):
            tokens, text_indices, token_indices = _distinct_tokens(batch["text"])
            is_toxic = np.asarray(batch["toxic"])[text_indices]
            total_counts, toxic_counts = (
                np.bincount(indices, minlength=len(tokens))
                for indices in (token_indices, token_indices[is_toxic])
            )
            yield pa.record_batch(
                {"word": tokens, "seen": total_counts, "toxic": toxic_counts}
            )

    # Only words from near-duplicates need a shuffle to deduplicate them before counting.
    singleton_counts = examples.where(col("copies") == 1).mapInArrow(
        count_words, "word string, seen long, toxic long"
    )
    group_words = (
        _explode_distinct_words(examples.where(col("copies") > 1))
        .drop("example")
        .distinct()
    )
    group_words = group_words.select(
        "word", lit(1).alias("seen"), col("toxic").cast("long")
    )
    counts = singleton_counts.unionByName(group_words).groupBy("word")
    return materialize(
        counts.agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")),
        "labelled-words",
    )


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each row into one per ``term`` that would match its ``word``: the word itself and each ``stem``."""
    lengths = F.filter(
        lit([0, *_STEM_LENGTHS]), lambda length: length <= F.length("word")
    )
    is_stem = col("length") > 0
    spelling = when(is_stem, left("word", "length")).otherwise(col("word"))
    return words.withColumn("length", explode(lengths)).withColumns(
        {"term": spelling, "stem": is_stem}
    )


def _order_by_strength() -> list[Column]:
    return [desc("strength"), asc("stem"), F.length("term").desc(), asc("term")]


def _find_candidate_terms(word_counts: DataFrame) -> DataFrame:
    """Find words and stems significantly associated with toxic examples. ``strength`` is the log-likelihood ratio."""
    vocabulary_size, total_count, toxic_count = word_counts.agg(
        F.count("*"), F.sum("seen"), F.sum("toxic")
    ).first()
    if not toxic_count or toxic_count >= _MIN_PRECISION * total_count:
        return word_counts.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA)
    term_counts = (
        _explode_terms(word_counts)
        .groupBy("term", "stem")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    )
    class_stats = (
        (col("toxic"), toxic_count / total_count),
        (col("seen") - col("toxic"), 1 - toxic_count / total_count),
    )
    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / col("seen") / base_rate))
        for count, base_rate in class_stats
    )
    return (
        term_counts.where(col("toxic") >= _MIN_PRECISION * col("seen"))
        .select("term", "stem", log_likelihood_ratio.alias("strength"))
        .where(col("strength") > math.log(vocabulary_size))
    )


def _prune_overlapping_terms(candidates: DataFrame) -> DataFrame:
    """In descending strength, drop terms covered by a retained stem and stems that are prefixes of a retained term.

    Only terms with a common prefix can overlap, so each prefix group is pruned independently.
    """

    def prune_partition(batches: RecordBatches) -> RecordBatches:
        current_prefix = None
        kept_stems = set()
        kept_prefixes = set()
        for batch in batches:
            keep_mask = []
            for term, is_stem in zip(
                batch["term"].to_pylist(), batch["stem"].to_pylist(), strict=True
            ):
                if term[: _STEM_LENGTHS.start] != current_prefix:
                    current_prefix = term[: _STEM_LENGTHS.start]
                    kept_stems = set()
                    kept_prefixes = set()
                prefixes = {term[:length] for length in _STEM_LENGTHS}
                keep_mask.append(
                    kept_stems.isdisjoint(prefixes)
                    and not (is_stem and term in kept_prefixes)
                )
                if keep_mask[-1]:
                    kept_prefixes |= prefixes
                    if is_stem:
                        kept_stems.add(term)
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    partition_key = substring("term", 1, _STEM_LENGTHS.start)
    sorted_candidates = candidates.repartition(partition_key).sortWithinPartitions(
        partition_key, *_order_by_strength()
    )
    return materialize(
        sorted_candidates.mapInArrow(prune_partition, _CANDIDATES_SCHEMA),
        "candidate-terms",
    )


def _select_supported_terms(
    examples: DataFrame, word_counts: DataFrame, terms: DataFrame
) -> list[Term]:
    """Return the terms that rank among a toxic example's top terms in several groups, strongest first.

    A passage shared by toxic texts makes all its rare words look toxic. This drops those that merely co-occur.
    """
    word_terms = materialize(
        _explode_terms(word_counts)
        .join(terms, ["term", "stem"])
        .select("word", *terms.columns),
        "term-words",
    )
    example_terms = (
        _explode_distinct_words(examples.where("toxic"))
        .join(word_terms, "word")
        .drop("word")
        .distinct()
    )
    top_terms = top_n_per_group(
        example_terms, ["example"], _order_by_strength(), _TERMS_PER_VOUCHER
    )
    support_counts = top_terms.groupBy(terms.columns).agg(
        count_distinct("group").alias("vouchers")
    )
    lexicon = support_counts.where(col("vouchers") >= _MIN_VOUCHERS).orderBy(
        _order_by_strength()
    )
    return [_build_term(row.term, row.stem) for row in lexicon.collect()]


def _build_model_with_lookalikes(
    word_counts: DataFrame, terms: list[Term]
) -> ToxicityModel:
    """Build a model that exempts benign training words that fuzzy-match a term. Other matches count as misspellings."""
    get_automaton = _broadcast_automaton(word_counts.sparkSession, terms)

    def filter_fuzzy_matches(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            yield batch.filter(get_automaton().match(batch["word"])[1] > 0)

    lookalikes = (
        word_counts.where(2 * col("toxic") < col("seen"))
        .select("word")
        .mapInArrow(filter_fuzzy_matches, "word string")
    )
    return ToxicityModel(
        tuple(terms), tuple(sorted(lookalikes.toArrow()["word"].to_pylist()))
    )


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps and L2 regularisation towards the prior weights."""
    get_matcher = _broadcast_matcher(examples.sparkSession, model)

    def featurize(batches: RecordBatches) -> RecordBatches:
        for batch in split_batches(batches, "text"):
            features = _extract_features(batch["text"], *get_matcher())
            yield pa.record_batch(
                {
                    "features": list(features),
                    "toxic": batch["toxic"],
                    "copies": batch["copies"],
                }
            )

    feature_table = examples.mapInArrow(
        featurize, "features array<double>, toxic boolean, copies long"
    ).toArrow()
    features = (
        pc.list_flatten(feature_table["features"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_WEIGHTS))
    )
    labels = feature_table["toxic"].to_numpy()
    sample_weights = 1 / feature_table["copies"].to_numpy()

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + np.square(weights - _PRIOR_WEIGHTS).sum() / 2
        )

    weights = np.array(_PRIOR_WEIGHTS)
    for _ in range(30):
        predicted = _predict_probability(features, weights)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (predicted - labels))
            + weights
            - _PRIOR_WEIGHTS,
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights - step * damping for damping in (1, 0.25, 0.05, 0.005, 0)),
            key=loss,
        )
    return tuple(weights.round(6).tolist())


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_labels: int = 200_000,
) -> ToxicityModel:
    """Train a lexicon and weights on the documents that have a ``toxic`` label of 1 or 0 in ``labels``.

    At most ``max_labels`` labelled ids are used, sampled by hash. All terms with enough support are retained.
    Null ids and null labels are ignored. Duplicate texts count once, and are toxic if any of their labels is.
    Near-duplicates with the same label count as one example containing the union of their words.
    A seed is dropped if it occurs in more clean examples than toxic ones. Without labels, the result equals
    ``build_seed_model``.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = bounded_sample(doc_labels, "doc_id", max_labels)
    texts = documents.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    examples = texts.groupBy(make_valid_utf8(text_or_empty()).alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    examples = _with_duplicate_groups(
        materialize(examples.withColumn("example", xxhash64("text")), "labelled-texts")
    )

    word_counts = _count_word_groups(examples)
    learned_terms = _select_supported_terms(
        examples,
        word_counts,
        _prune_overlapping_terms(_find_candidate_terms(word_counts)),
    )
    seed_terms = build_seed_model(seeds).terms
    benign_seeds = word_counts.where(
        col("word").isin([seed.spelling for seed in seed_terms])
        & (2 * col("toxic") < col("seen"))
    )
    excluded_terms = {_build_term(row.word) for row in benign_seeds.collect()} | set(
        learned_terms
    )
    model = _build_model_with_lookalikes(
        word_counts,
        learned_terms + [seed for seed in seed_terms if seed not in excluded_terms],
    )
    return replace(model, weights=_fit_weights(examples, model))


def toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that a row's full ``text`` is toxic. It depends only on the text and needs no shuffle.

    Null and empty texts score the same as any text without a lexicon hit, and identical texts get identical scores.
    """
    get_matcher = _broadcast_matcher(spark, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        features = np.concatenate(
            [_extract_features(batch["text"], *get_matcher()) for batch in batches]
        )
        return pa.array(_predict_probability(features, model.weights))

    return score(make_valid_utf8(text_or_empty()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add each text's ``toxicity`` as ``score``, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    Existing columns with those names are overwritten. All rows are preserved, including duplicates, and empty
    input returns no rows.
    """
    scored = documents.withColumn("score", toxicity(documents.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return documents.where(toxicity(documents.sparkSession, model) < threshold)
