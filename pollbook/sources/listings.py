"""Parser for HTML ranking pages, where an entry's position on the page is its rank."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    exists,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from pollbook import schemas
from pollbook.functions.text import (
    extract_first_integer,
    is_blank,
    strip,
    parse_integer,
)
from pollbook.session import repartition_if_small
from pollbook.sources.captures import finalize_parse
from pollbook.sources.markup import ENTRY_FIELDS, extract_page_entries

# Spark config for running ``parse_pages``. By default an Arrow batch contains thousands of pages, which the
# Python worker holds in memory along with all their parsed tags and entries.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_RAW_ENTRIES_TYPE = ArrayType(
    schemas.columns(**dict.fromkeys(ENTRY_FIELDS, schemas.STRING))
)


def _raw_entries(pages: pa.Array) -> pa.Array:
    entry_type = pa.struct([(name, pa.string()) for name in ENTRY_FIELDS])
    return pa.array(
        extract_page_entries(page.as_py() for page in pages), pa.list_(entry_type)
    )


def _cast_entry(raw: Column, index: Column) -> Column:
    return struct(
        (index + 1).alias("sort_index"),
        regexp_replace(raw["href"], "^/+", "").alias("repository_name"),
        coalesce(strip(raw["language"]), lit("")).alias("repo_language"),
        parse_integer(strip(raw["stars"])).alias("repo_star"),
        parse_integer(strip(raw["forks"])).alias("repo_fork"),
        extract_first_integer(raw["gain"]).alias("repo_star_today"),
    )


def parse_pages(captures: DataFrame) -> DataFrame:
    """Parse each page into a row with an ``entries`` array.

    The whole page is rejected if it has no entries or if any entry has a missing name or an unparseable count,
    because dropping an entry would shift the ranks of those after it.
    """
    raw_entries = arrow_udf(_raw_entries, _RAW_ENTRIES_TYPE)("body")
    parsed_df = repartition_if_small(captures).withColumn(
        "entries", transform(raw_entries, _cast_entry)
    )
    counts = concat("entries.repo_star", "entries.repo_fork", "entries.repo_star_today")
    return finalize_parse(
        parsed_df,
        no_response=isnull("body"),
        no_entries=size("entries") == 0,
        missing_name=exists("entries.repository_name", is_blank),
        unreadable_count=exists(counts, isnull),
    )


def extract_listing(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry."""
    return pages.select(
        "capture_id",
        "spoken_language",
        "list_language",
        "captured_at",
        inline("entries"),
    )
