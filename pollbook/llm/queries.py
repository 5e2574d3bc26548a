"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from pollbook.llm.exact_dedup import find_exact_duplicates
from pollbook.llm.language_model import score_documents
from pollbook.llm.mixing import mix_sources
from pollbook.llm.neighbours import nearest_neighbours
from pollbook.llm.packing import chunk_documents, pack_pieces
from pollbook.llm.repeats import remove_repeats
from pollbook.llm.simhash import find_near_duplicates
from pollbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pollbook.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rules_df
from pollbook.session import new_temp_path, repartition_if_small
from pollbook.sources.tables import get_input_name

# URL filter rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{get_input_name(table)}")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_packing_report(documents: DataFrame) -> DataFrame:
    """Return each piece's position in 2,048-token sequences, with its token ids replaced by a checksum."""
    return pack_pieces(
        chunk_documents(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's position."""
    return build_packing_report(read_corpus_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mixture with each source weighted by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Pages that match no rule are allowed."""
    verdicts_df = judge_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        ),
        ",",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one seventh of the documents held out."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(7, 2)
    )


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").where(~_in_fold(3, 1))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        repartition_if_small(documents),
        toxicity_model(spark, documents, data_dir),
        threshold=0.7,
    )
    return scored_df.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 100 == 0), k=10
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and its cluster, linked by Hamming distance at most 2."""
    clusters_df = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a hash of the remainder."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
