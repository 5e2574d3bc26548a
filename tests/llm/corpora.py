"""Small test corpora and helpers for the corpus operator tests."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "content",
    "count",
    "copy",
    "score",
    "ids",
    "length",
    "fingerprint",
    "spans",
    "rule",
    "a.b",
)

# Null, empty, whitespace-only and very long texts; null and duplicate IDs; a duplicate row; multibyte characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (None, "a text without an id"),
    (None, None),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "one id"),
    (5, "for two different texts"),
    (-6, "ÉCOLE Straße 你好 \U0001f600 no\u00a0break nul\x00byte e\u0301 ΟΔΟΣ"),
    (2**62, " ".join(f"long{i % 977}" for i in range(30_000))),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows, **extra_columns: pa.DataType) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text, ...)`` tuples and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random words of two to four syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against a single Parquet table and return the result."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return connection.sql(query).to_arrow_table()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
