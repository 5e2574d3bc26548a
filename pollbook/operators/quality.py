"""Schema and key constraint checks for file-based tables, which do not enforce constraints themselves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    length,
    lit,
    nullif,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from pollbook.functions.labels import all_matching_labels
from pollbook.session import ENTRIES_PER_TASK, estimate_num_partitions

_SAMPLE_SIZE_PER_TASK = 100


class ConstraintViolation(Exception):
    """Raised when a table version that is about to be committed violates a constraint."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Column] | None = None,
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Cast ``df`` to ``schema``, listing columns with invalid values in ``bad_columns`` instead of failing.

    Values that cannot be cast become null. Strings over their maximum length are flagged but not truncated.
    Missing columns are filled with their default, or null.
    """
    defaults = defaults or {}
    max_lengths = max_lengths or {}
    cast_columns, invalid_flags = [], {}
    for field in schema:
        name = field.name
        raw_value = col(name) if name in df.columns else defaults.get(name, lit(None))
        cast_value = raw_value.try_cast(field.dataType)
        cast_columns.append(cast_value.alias(name))
        invalid_flags[name] = raw_value.isNotNull() & cast_value.isNull()
        if name in max_lengths:
            invalid_flags[name] |= length(cast_value) > max_lengths[name]
    bad_columns = nullif(array_join(all_matching_labels(**invalid_flags), ","), lit(""))
    return df.select(*cast_columns, bad_columns.alias("bad_columns"))


def _count_rows_by_value(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` of each distinct row, using bounded memory per task.

    Keys are mostly unique, so map-side aggregation would hold a whole file split in memory for no benefit.
    Rows are repartitioned by key first, except for hot keys (found by sampling), which would skew a partition.
    """

    def count_rows(subset: DataFrame) -> DataFrame:
        return subset.groupBy(df.columns).agg(count("*").alias("row_count"))

    num_rows = df.count()
    if num_rows <= ENTRIES_PER_TASK:
        return count_rows(df)
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    key_hash = xxhash64(*df.columns)
    sampled = (
        df.sample(min(1.0, num_partitions * _SAMPLE_SIZE_PER_TASK / num_rows), seed=0)
        .groupBy(key_hash)
        .count()
    )
    is_hot_key = key_hash.isin(
        [
            row[0]
            for row in sampled.where(4 * col("count") > _SAMPLE_SIZE_PER_TASK).collect()
        ]
    )
    repartitioned = df.where(~is_hot_key).repartition(num_partitions, *df.columns)
    return count_rows(repartitioned).union(count_rows(df.where(is_hot_key)))


def find_key_violations(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Return ``key_text``, ``row_count`` and ``has_null`` for each ``key`` that is duplicated or contains a null."""
    keys_df = df.select(*key)
    key_counts = _count_rows_by_value(keys_df)
    parts = [
        unix_micros(f.name) if f.dataType == TimestampType() else col(f.name)
        for f in keys_df.schema
    ]
    key_text = concat_ws(
        "|", *(coalesce(part.cast("string"), lit("<null>")) for part in parts)
    )
    has_null = greatest(lit(False), *map(isnull, keys_df.columns))
    return key_counts.where((col("row_count") > 1) | has_null).select(
        key_text.alias("key_text"), "row_count", has_null.alias("has_null")
    )


def require_unique(df: DataFrame, key: Sequence[Column | str]) -> None:
    """Raise ``ConstraintViolation`` unless ``key`` is unique and non-null."""
    violation = find_key_violations(df, key).first()
    if violation:
        raise ConstraintViolation(
            f"Key {violation.key_text} is null or repeated ({violation.row_count} rows)."
        )
