"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even with duplicate or null ids. Sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``row_key`` in the single-column DataFrame ``keys``."""
    # Materialized keys have nullable fields. Cast to the same type, or the window would shuffle the texts again.
    keyed = documents.select(
        row_key().cast(keys.schema[0].dataType).alias("key"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    matched = keyed.join(keys.toDF("key"), "key", "left_semi").withColumn(
        "repeat", row_number
    )
    return matched.where(col("repeat") == 1).select("row.*")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of a unique ``key``, filtering out most others before sorting."""
    unit_hash = pmod(xxhash64(key), lit(1 << 62)) / float(1 << 62)
    return (
        df.where(unit_hash * df.count() <= 2 * max_rows + 100)
        .orderBy(unit_hash)
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
