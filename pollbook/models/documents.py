"""Text models for repositories: programming language classification and topic modelling."""

from datetime import date
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    isnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from pollbook.functions.clock import week_start
from pollbook.functions.text import is_blank, name_key
from pollbook.models.topics import (
    hash_bucket,
    bucket_weights,
    fit_topics,
    infer_mixtures,
)
from pollbook.operators.grouping import top_n_per_group
from pollbook.schemas import INT, STRING, columns
from pollbook.session import (
    ENTRIES_PER_TASK,
    prepare_for_join,
    materialize,
    repartition_if_small,
    estimate_num_partitions,
)
from pollbook.sources.tables import empty_table

_SIGNIFICANCE_STDDEVS = 4
_MIXTURES_SCHEMA = columns(
    name_key=STRING, topic=INT, weight=DoubleType(), top_terms=STRING
)


def _words(text: Column | str) -> Column:
    """Tokenise text into lowercase words. Chinese has no spaces, so it is split into two-character tokens."""
    return regexp_extract_all(
        lower(text), lit(r"\p{IsHan}{1,2}|[\p{L}\p{N}_+&&[^\p{IsHan}]]+"), 0
    )


def _select_discriminative_words(
    training_df: DataFrame, language_counts: DataFrame
) -> DataFrame:
    """Return the per-language ``count`` of each word that passes chi-squared feature selection."""
    num_docs, dof = language_counts.agg(F.sum("documents"), count("*") - 1).first()
    doc_freq = col("count").cast("double")
    total_freq = F.sum("count").cast("double")
    chi_squared = try_divide(
        num_docs * (num_docs * F.sum(doc_freq**2 / col("documents")) - total_freq**2),
        total_freq * (num_docs - total_freq),
    )
    word_counts = (
        training_df.select("repo_language", explode("words").alias("word"))
        .groupBy("repo_language", "word")
        .count()
    )
    word_counts = materialize(word_counts, "language-words")
    selected_words = (
        word_counts.join(language_counts, "repo_language")
        .groupBy("word")
        .agg(chi_squared.alias("chi_squared"))
        .where(col("chi_squared") > dof + _SIGNIFICANCE_STDDEVS * sqrt(2 * dof))
    )
    return materialize(
        word_counts.join(selected_words, "word", "left_semi"), "telling-words"
    )


def _sum_log_likelihoods(
    inference_df: DataFrame, model: DataFrame, num_languages: int
) -> DataFrame:
    """Return each document's in-vocabulary word count (``known``) and summed log weights by language (``evidence``).

    Words are partitioned by document before being exploded by language, and the partition count scales with the
    number of documents. Aggregating while partitioned by word would give every task a partial sum for every document.
    """
    weights = collect_list(struct("repo_language", log1p("count").alias("evidence")))
    word_weights = materialize(
        model.groupBy("word").agg(weights.alias("weights")), "language-model"
    )
    # Spark underestimates the size of the exploded words and would broadcast or sort them without a join hint.
    word_weights = word_weights.hint(
        "broadcast" if model.count() <= ENTRIES_PER_TASK else "shuffle_hash"
    )
    num_partitions = estimate_num_partitions(
        inference_df.sparkSession, inference_df.count() * num_languages
    )
    return (
        inference_df.repartition(num_partitions, "repository_name")
        .select("repository_name", explode(array_append("words", "")).alias("word"))
        .join(word_weights, "word")
        # Spark skips this shuffle after a broadcast join, which preserves the partitioning.
        .repartition(num_partitions, "repository_name")
        .select("repository_name", posexplode("weights").alias("place", "weight"))
        .select("repository_name", "place", "weight.*")
        .groupBy("repository_name", "repo_language")
        .agg(
            F.sum("evidence").alias("evidence"),
            count_if(col("place") == 0).alias("known"),
        )
        .groupBy("repository_name")
        .agg(
            collect_list(struct("repo_language", "evidence")).alias("evidence"),
            F.sum("known").alias("known"),
        )
        .withColumn("evidence", map_from_entries("evidence"))
    )


def _score_naive_bayes(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add a ``scores`` array holding each ``language`` and its unnormalised log posterior (``odds``).

    The model is a table of counts by word and language, which is joined to the documents' words.
    """
    language_counts = materialize(
        training_df.groupBy("repo_language").agg(count("*").alias("documents")),
        "languages",
    )
    model = _select_discriminative_words(training_df, language_counts)
    # Every document gets an empty-string token, so the vocabulary is non-empty even if no words are selected.
    model = model.unionByName(
        language_counts.withColumn("word", lit("")).withColumnRenamed(
            "documents", "count"
        )
    )
    vocab_size = model.select("word").distinct().count()
    priors = (
        model.groupBy("repo_language")
        .agg(log(F.sum("count") + vocab_size).alias("per_word"))
        .join(language_counts, "repo_language")
        .agg(sort_array(collect_list(struct("repo_language", "documents", "per_word"))))
    )
    log_likelihoods = _sum_log_likelihoods(inference_df, model, language_counts.count())

    def score_language(prior: Column) -> Column:
        log_likelihood = (
            zeroifnull(try_element_at("evidence", prior.repo_language))
            - col("known") * prior.per_word
        )
        # Round so that floating-point summation order cannot give identical documents different scores.
        return struct(
            F.round(log(prior.documents) + log_likelihood, 6).alias("odds"),
            prior.repo_language.alias("language"),
        )

    scored_df = inference_df.join(log_likelihoods, "repository_name").withColumn(
        "priors", priors.scalar()
    )
    return scored_df.withColumn("scores", transform("priors", score_language))


def predict_language(entities: DataFrame, cutoff: date) -> DataFrame:
    """Predict each repository's language from its readme, using naive Bayes on discriminative words.

    Repositories that have a language and were first listed before ``cutoff`` form the training set. All others with
    a readme get a ``predicted_language`` and ``confidence``, both null if the training set is empty.
    """
    is_training = (col("repo_language") != "") & (col("first_in_trending") < cutoff)
    documents = repartition_if_small(entities.where(~is_blank("readme"))).select(
        "repository_name",
        "repo_language",
        array_distinct(_words("readme")).alias("words"),
        is_training.alias("trains"),
    )
    documents = materialize(documents, "readme-words")
    training_df = documents.where("trains")
    inference_df = documents.where(~col("trains"))
    if training_df.isEmpty():
        null_predictions = {
            "predicted_language": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return inference_df.select("repository_name", "repo_language").withColumns(
            null_predictions
        )

    best_score = col("best")
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score.odds - best_score.odds)
    )
    return (
        _score_naive_bayes(training_df, inference_df)
        .withColumn("best", array_max("scores"))
        .withColumns(
            {
                "predicted_language": best_score.language,
                "confidence": 1 / softmax_denominator,
            }
        )
        .select("repository_name", "repo_language", "predicted_language", "confidence")
    )


def _count_topic_words(entities: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` per repository, dropping common words unless it has no others."""
    words = explode(_words(concat_ws("\n", "about", "readme"))).alias("word")
    word_counts = materialize(
        repartition_if_small(entities)
        .select(name_key(), words)
        .groupBy("name_key", "word")
        .count(),
        "words",
    )
    common_words = (
        word_counts.groupBy("word")
        .count()
        .where(2 * col("count") > word_counts.select("name_key").distinct().count())
    )
    flagged_df = word_counts.join(
        prepare_for_join(
            common_words.withColumnRenamed("count", "common"), "common-words"
        ),
        "word",
        "left",
    )
    has_uncommon_words = bool_or(isnull("common")).over(Window.partitionBy("name_key"))
    filtered_df = flagged_df.withColumn(
        "is_kept", isnull("common") | ~has_uncommon_words
    ).where("is_kept")
    return materialize(filtered_df.select(word_counts.columns), "theme-words")


def _top_terms(weights: DataFrame, word_counts: DataFrame, terms: int) -> DataFrame:
    """Return each topic's ``top_terms``. Words that collide in a hash bucket split its weight by their counts."""
    bucket_share = col("count") / F.sum("count").over(Window.partitionBy("bucket"))
    word_shares = (
        word_counts.groupBy("word", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("share", bucket_share)
    )
    order_by = [(col("weight") * col("share")).desc(), "word"]
    top_words = top_n_per_group(
        word_shares.join(weights, "bucket"), ["topic"], order_by, terms
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_terms")
    )


def _compute_topic_mixtures(entities: DataFrame, topics: int, terms: int) -> DataFrame:
    """Return one row per repository and ``topic``, with the topic's ``top_terms`` and its ``weight`` in the text.

    Feature hashing covers every word, and each training pass scans the full corpus.
    """
    word_counts = _count_topic_words(entities).withColumn("bucket", hash_bucket("word"))
    if word_counts.isEmpty():
        return empty_table(entities.sparkSession, _MIXTURES_SCHEMA)
    documents = (
        word_counts.groupBy("name_key", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("name_key")
        .agg(sort_array(collect_list(struct("bucket", "count"))).alias("words"))
        .select(
            "name_key",
            col("words.bucket").alias("buckets"),
            col("words.count").alias("counts"),
        )
    )
    documents = materialize(repartition_if_small(documents), "theme-documents")
    model = fit_topics(documents, topics)
    topic_rows = sorted(
        _top_terms(
            bucket_weights(entities.sparkSession, model), word_counts, terms
        ).collect()
    )
    top_terms = lit([row.top_terms for row in topic_rows])[col("topic")]
    return infer_mixtures(documents, model).withColumn("top_terms", top_terms)


def weekly_topics(
    entities: DataFrame, rankings: DataFrame, topics: int, terms: int
) -> DataFrame:
    """Fit an LDA topic model to descriptions and readmes, and return each topic's weekly share of the rankings.

    Each ranking entry is split across its repository's topics, so a week's shares sum to 1. Words found in more
    than half of the documents are treated as stop words and kept only in documents that have no other words.
    """
    weekly_counts = rankings.groupBy(
        week_start("list_date").alias("week_start"), name_key()
    ).count()
    week_total = F.sum("list_places").over(Window.partitionBy("week_start"))
    return (
        weekly_counts.join(_compute_topic_mixtures(entities, topics, terms), "name_key")
        .groupBy("week_start", "topic", "top_terms")
        .agg(F.sum(col("count") * col("weight")).alias("list_places"))
        .where(col("list_places") > 0)
        .withColumn("share", col("list_places") / week_total)
    )
