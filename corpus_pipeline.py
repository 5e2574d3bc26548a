"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pollbook.llm.exact_dedup import drop_copies
from pollbook.llm.mixing import mix_sources
from pollbook.llm.packing import chunk_documents, pack_pieces
from pollbook.llm.queries import read_corpus_table, toxicity_model
from pollbook.llm.simhash import drop_near_copies
from pollbook.llm.toxicity import drop_toxic
from pollbook.session import intermediate_tables, new_temp_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir), threshold=0.7)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring whitespace differences."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking SimHash fingerprints within Hamming distance 2."""
    return drop_near_copies(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source by the square root of its size. Upsampled rows keep their ID."""
    return mix_sources(docs, numbered=False)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, upsampled ones included, and pack into 2,048-token sequences. Chunks keep their IDs."""
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory.

    A stage's intermediate tables are released as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_temp_path(spark, name)
        with intermediate_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
